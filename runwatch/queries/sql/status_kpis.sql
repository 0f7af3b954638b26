-- uses: job_report, run_report
SELECT platform, data_product,
       count(DISTINCT run_id) FILTER (upper(status) IN ('RUNNING', 'INPROGRESS', 'QUEUED')) AS running,
       count(DISTINCT run_id) FILTER (upper(status) = 'SUCCESS') AS completed,
       count(DISTINCT run_id) FILTER (upper(status) IN ('FAILURE', 'FAILED')) AS failed,
       count(DISTINCT job_id) FILTER (not_started_flag = 'Y') AS not_started
FROM job_report LEFT JOIN (SELECT * FROM run_report WHERE report_date = DATE '2025-03-19') USING (job_id)
GROUP BY ALL
