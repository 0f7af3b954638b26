-- The next run table per platform, after a cycle and after a bulk merge.
-- uses: live_runs, polled_runs, detailed_observations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY platform, run_id ORDER BY observed_at, poll_id, position) AS number,
           count(*) OVER (PARTITION BY platform, run_id) AS total
    FROM detailed_observations
    WHERE observed_at <= TIMESTAMP '2025-03-18 22:00:00'
), updates AS (
    SELECT platform || ' cycle' AS job, run_id, job_id, instance, start_time, run_url, schedule,
           status, end_time, job_parameters
    FROM polled_runs
    UNION ALL
    SELECT platform || ' merge', run_id, earliest.job_id, earliest.instance, earliest.start_time, earliest.run_url, '',
           latest.status, latest.end_time, latest.job_parameters
    FROM numbered AS earliest JOIN numbered AS latest USING (platform, run_id)
    WHERE earliest.number = 1 AND latest.number = latest.total
)
SELECT * FROM (SELECT unnest(['flow cycle', 'job cycle', 'flow merge', 'job merge']) AS job, * FROM live_runs)
ANTI JOIN updates USING (job, run_id)
UNION ALL BY NAME
SELECT job, live_runs.* REPLACE (updates.status AS status, updates.end_time AS end_time,
                                 updates.job_parameters AS job_parameters,
                                 TIMESTAMP '2025-03-18 22:00:00' AS modified_at)
FROM live_runs JOIN updates USING (run_id)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-03-18 22:00:00' AS created_at, created_at AS modified_at, DATE '2025-03-18' AS as_of_date
FROM updates ANTI JOIN live_runs USING (run_id)
