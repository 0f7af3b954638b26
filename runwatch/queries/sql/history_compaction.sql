-- uses: archived_runs
WITH spelled AS (
    SELECT * REPLACE (CASE upper(status) WHEN 'FAILED' THEN 'FAILURE' WHEN 'INPROGRESS' THEN 'RUNNING'
                                         ELSE upper(status) END AS status)
    FROM archived_runs
    WHERE run_id IS NOT NULL
)
SELECT run_id, job_id, instance, status, start_time, end_time, modified_at, as_of_date, error_message,
       count(*) OVER (PARTITION BY run_id) AS versions
FROM spelled
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY modified_at DESC NULLS LAST, end_time DESC NULLS LAST, start_time DESC NULLS LAST,
             status DESC NULLS LAST, job_id DESC NULLS LAST, instance DESC NULLS LAST,
             as_of_date DESC NULLS LAST, error_message DESC NULLS LAST) = 1
