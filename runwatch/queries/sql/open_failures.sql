-- uses: live_runs, tracked_jobs
SELECT DISTINCT platform, run_id, job_id, instance, live_runs.schedule, coalesce(end_time, start_time) AS cutoff
FROM live_runs JOIN tracked_jobs USING (job_id, instance)
WHERE upper(status) = 'FAILURE' AND as_of_date = DATE '2025-03-18' AND cutoff IS NOT NULL
