-- uses: logged_failures, archived_runs
SELECT trim(job_id, ' ') AS job_id, run_id, error_message,
       CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
       start_time + INTERVAL 330 MINUTE AS start_local, end_time + INTERVAL 330 MINUTE AS end_local,
       failed_time + INTERVAL 330 MINUTE AS failed_local, schedule AS schedule_utc,
       CASE WHEN no_end THEN -1 ELSE date_diff('minute', start_time, end_time) END AS duration_minutes,
       run_url, as_of_date
FROM (
    SELECT *, end_time IS NULL OR CAST(end_time AS DATE) = DATE '1970-01-01' AS no_end FROM logged_failures
    UNION ALL BY NAME
    SELECT *, end_time AS failed_time FROM archived_runs
    WHERE upper(status) IN ('FAILURE', 'FAILED') AND as_of_date >= DATE '2025-03-11')
