-- uses: job_report, run_report, failure_report
SELECT 'job_report' AS dataset, count(*) AS row_count, count(DISTINCT job_id) AS job_count,
       count(*) FILTER (not_started_flag = 'Y') AS flagged_count
FROM job_report
UNION ALL
SELECT 'run_report', count(*), count(DISTINCT job_id), count(*) FILTER (long_running_flag = 'Y') FROM run_report
UNION ALL
SELECT 'failure_report', count(*), count(DISTINCT job_id), 0 FROM failure_report
UNION ALL
SELECT 'status_dim', count(*), 0, 0 FROM status_dim
