-- Each task of each job record, whether it failed, and its message.
-- uses: job_records
WITH tasks AS (
    SELECT poll_id, position, unnest(listed) AS task, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(record, '$.tasks[*]') AS listed FROM job_records)
), states AS (
    SELECT *, CASE WHEN json_type(task, '$.status.life_cycle_state') = 'VARCHAR'
                        AND (task ->> '$.status.life_cycle_state') <> '' THEN task -> '$.status'
                   WHEN json_type(task, '$.state') = 'OBJECT' THEN task -> '$.state'
                   ELSE task -> '$.status' END AS state
    FROM tasks
    WHERE json_type(task) = 'OBJECT'
), texts AS (
    SELECT *, list_transform(
        [json_extract(task, '$.task_key')]
            || json_extract(state, ['$.result_state', '$.state_message', '$.termination_details.message']),
        lambda value: CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END) AS fields
    FROM (SELECT * REPLACE (coalesce(state, '{}') AS state) FROM states)
)
SELECT poll_id, position, place, coalesce(fields[1], 'unknown_task') AS task_key,
       coalesce(upper(fields[2]) IN ('FAILED', 'TIMEDOUT'), false) AS failed,
       coalesce(nullif(fields[3], ''), nullif(fields[4], '')) AS message
FROM texts
