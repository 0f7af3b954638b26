WITH headlines AS (
    SELECT *, translate(split_part(split_part(coalesce(error_message, ''), chr(10), 1), chr(13), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS headline
    FROM (SELECT * FROM failure_log
          UNION ALL BY NAME SELECT * FROM run_history WHERE upper(status) IN ('FAILURE', 'FAILED'))
)
SELECT trim(regexp_replace(regexp_replace(headline, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature,
       count(DISTINCT run_id) AS run_count, count(DISTINCT job_id) AS job_count,
       min(as_of_date) AS first_date, max(as_of_date) AS last_date
FROM headlines
GROUP BY signature
