-- uses: live_runs, feed_snapshot, active_runs
WITH reported AS (
    SELECT * FROM feed_snapshot QUALIFY row_number() OVER (PARTITION BY run_id, instance ORDER BY platform) = 1
)
SELECT run_id, stored.job_id, instance,
       CASE WHEN platform IS NULL THEN 'not_reported'
            WHEN upper(stored.status) IS DISTINCT FROM reported.status THEN 'status'
            WHEN stored.start_time IS DISTINCT FROM reported.start_time THEN 'start_time'
            WHEN stored.end_time IS DISTINCT FROM reported.end_time THEN 'end_time' END AS finding,
       stored.status AS stored_status, reported.status AS reported_status,
       run_id IN (SELECT run_id FROM active_runs) AS still_polled
FROM live_runs AS stored LEFT JOIN reported USING (run_id, instance)
WHERE finding IS NOT NULL
