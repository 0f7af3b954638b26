-- uses: unalerted_job_failures
SELECT job_id, run_id, workspace_id, timezone('UTC', created_at) AS created_at FROM alert_log
UNION ALL
SELECT job_id, run_id, instance, observed_at FROM unalerted_job_failures
