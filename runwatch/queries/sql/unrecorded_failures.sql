-- uses: feed_snapshot, tracked_jobs, recorded_runs
SELECT platform, instance, job_id, run_id, start_time, end_time
FROM feed_snapshot
SEMI JOIN tracked_jobs USING (platform, instance, job_id)
ANTI JOIN recorded_runs USING (run_id)
ANTI JOIN alert_log USING (run_id)
WHERE status = 'FAILURE'
