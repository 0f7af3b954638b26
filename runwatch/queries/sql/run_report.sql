-- uses: timed_runs, time_limits
SELECT run.* EXCLUDE (instance) REPLACE (trim(run.job_id, ' ') AS job_id),
       CASE WHEN duration_minutes > allowed_minutes THEN 'Y' ELSE 'N' END AS long_running_flag
FROM timed_runs AS run LEFT JOIN time_limits ON trim(time_limits.job_id, ' ') = run.job_id
