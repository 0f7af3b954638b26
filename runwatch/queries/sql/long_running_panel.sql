-- uses: timed_runs, time_limits
SELECT *, rank() OVER (ORDER BY overrun_minutes DESC) AS overrun_rank
FROM (
    SELECT DISTINCT run.job_id, run_id, status, start_local, duration_minutes, estimated_duration,
           duration_minutes - estimated_duration AS overrun_minutes
    FROM timed_runs AS run JOIN time_limits ON trim(time_limits.job_id, ' ') = run.job_id
    WHERE duration_minutes > allowed_minutes)
