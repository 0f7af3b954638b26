-- uses: logged_failures, detailed_observations
SELECT run_id, job_id, instance, error_code, error_message, start_time, end_time, failed_time, as_of_date,
       false AS added
FROM logged_failures
UNION ALL
SELECT run_id, job_id, instance, error_code,
       CASE WHEN platform = 'job' THEN left(error_message, 4000) ELSE error_message END,
       start_time, end_time, TIMESTAMP '2025-03-18 22:00:00', DATE '2025-03-18', true
FROM detailed_observations ANTI JOIN logged_failures USING (run_id)
WHERE status = 'FAILURE' AND observed_at <= TIMESTAMP '2025-03-18 22:00:00'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at, platform, poll_id, position) = 1
