-- uses: job_feed_ingest, job_records, job_tasks
WITH task_errors AS (
    SELECT poll_id, position,
           array_to_string(list(task_key || ': ' || message ORDER BY place)[1:3], '; ') AS from_tasks
    FROM job_tasks
    WHERE failed AND message IS NOT NULL
    GROUP BY ALL
), failures AS (
    SELECT poll_id, position, seen.job_id, seen.run_id, from_tasks, list_transform(
        json_extract(state, ['$.termination_details.code', '$.state_message', '$.termination_details.message']),
        lambda value: CASE WHEN json_type(value) = 'VARCHAR' THEN nullif(value ->> '$', '') END) AS fields
    FROM job_feed_ingest AS seen
    JOIN job_records USING (poll_id, position)
    LEFT JOIN task_errors USING (poll_id, position)
    WHERE status = 'FAILURE'
)
SELECT poll_id, position, job_id, run_id, coalesce(fields[1], '') AS error_code,
       coalesce(fields[2], fields[3], from_tasks, 'No failure message available') AS error_message,
       CASE WHEN fields[2] IS NOT NULL THEN 'state'
            WHEN fields[3] IS NOT NULL THEN 'termination'
            WHEN from_tasks IS NOT NULL THEN 'tasks'
            ELSE 'none' END AS message_source
FROM failures
