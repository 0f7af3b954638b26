-- uses: unalerted_job_failures
SELECT run_id, job_id, instance, observed_at AS first_failed_at, error_message AS failure_reason
FROM unalerted_job_failures
