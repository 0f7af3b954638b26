-- uses: current_runs, tracked_jobs
SELECT DISTINCT platform, job_id, instance, run_id, status, start_time
FROM current_runs JOIN tracked_jobs USING (job_id, instance)
WHERE upper(status) IN ('RUNNING', 'QUEUED') OR (upper(status) = 'INPROGRESS' AND platform = 'flow')
