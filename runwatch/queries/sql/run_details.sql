-- uses: run_report, job_report
SELECT DISTINCT job_id, run_id, status, start_local, end_local, duration_minutes, run_url,
       platform, job_name, data_product, job_url
FROM run_report LEFT JOIN job_report USING (job_id)
WHERE platform = 'flow' AND upper(status) IN ('FAILURE', 'RUNNING')
