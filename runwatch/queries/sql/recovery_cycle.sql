-- uses: live_runs, flow_recovery_matches, job_recovery_matches, flow_run_links, feed_snapshot
WITH flows AS (
    SELECT found.*, link.run_url AS rerun_url
    FROM flow_recovery_matches AS found
    JOIN flow_run_links AS link ON (link.instance, link.job_id, link.run_id) = (found.instance, found.job_id, rerun_id)
), repairs AS (
    SELECT * FROM flows
    UNION ALL
    SELECT found.*, coalesce(seen.run_url, '')
    FROM job_recovery_matches AS found JOIN feed_snapshot AS seen ON seen.platform = 'job' AND seen.run_id = rerun_id
    WHERE found.run_id NOT IN (SELECT run_id FROM flows) AND rerun_id NOT IN (SELECT rerun_id FROM flows)
)
SELECT * FROM live_runs ANTI JOIN repairs USING (run_id)
UNION ALL
SELECT live_runs.* REPLACE (rerun_id AS run_id, 'SUCCESS' AS status, rerun_start AS start_time, rerun_end AS end_time,
                            TIMESTAMP '2025-03-18 22:00:00' AS modified_at, rerun_url AS run_url)
FROM live_runs JOIN repairs ON repairs.run_id = live_runs.run_id
