-- uses: run_report, failure_report
SELECT report_date, count(long_running_flag) AS run_count,
       count(*) FILTER (long_running_flag = 'Y') AS long_running_count,
       count(*) FILTER (long_running_flag IS NULL) AS failure_count
FROM (SELECT report_date, long_running_flag FROM run_report UNION ALL SELECT report_date, NULL FROM failure_report)
GROUP BY report_date
