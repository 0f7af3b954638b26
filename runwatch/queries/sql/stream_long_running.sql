-- uses: observations, greatest_estimates
SELECT platform, instance, job_id, run_id, estimated_duration, min(observed_at) AS flagged_at,
       max(date_diff('minute', start_time, observed_at)) AS longest_minutes
FROM observations JOIN greatest_estimates USING (platform, instance, job_id)
WHERE status IN ('RUNNING', 'QUEUED') AND date_diff('minute', start_time, observed_at) > allowed_minutes
GROUP BY ALL
