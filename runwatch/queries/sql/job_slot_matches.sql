-- uses: unlogged_slots, latest_runs
SELECT instance, job_id, schedule, anchor, run_id, status, start_time
FROM unlogged_slots JOIN latest_runs USING (platform, instance, job_id)
WHERE platform = 'job' AND recency = 1 AND (start_time IS NULL OR start_time >= anchor)
