-- uses: observations
SELECT platform, run_id, job_id, instance, status, start_time, end_time, updated_at, run_url,
       observed_at, poll_id, position
FROM observations
WHERE observed_at <= TIMESTAMP '2025-03-18 22:00:00'
QUALIFY row_number() OVER (PARTITION BY platform, run_id ORDER BY observed_at DESC, poll_id DESC, position DESC) = 1
