-- uses: live_runs, archived_runs, logged_failures
WITH errors AS (
    SELECT run_id, error_message FROM logged_failures
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY failed_time NULLS LAST, error_message NULLS LAST) = 1
)
SELECT 'run_history' AS location, * FROM archived_runs
UNION ALL BY NAME
SELECT 'run_history' AS location, * EXCLUDE (job_parameters, schedule)
FROM (SELECT * FROM live_runs ANTI JOIN archived_runs USING (run_id)) LEFT JOIN errors USING (run_id)
WHERE as_of_date < DATE '2025-03-17'
UNION ALL BY NAME
SELECT 'runs' AS location, * EXCLUDE (job_parameters, schedule)
FROM live_runs
WHERE as_of_date IS NULL OR as_of_date >= DATE '2025-03-17'
