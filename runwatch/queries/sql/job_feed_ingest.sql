-- uses: job_records
WITH read AS (
    SELECT *, upper(state ->> '$.life_cycle_state') AS life_cycle,
           CASE WHEN json_type(state, '$.result_state') = 'VARCHAR'
                THEN upper(state ->> '$.result_state') END AS result,
           list_transform(json_extract(record, ['$.start_time', '$.end_time']), lambda value: CASE
               WHEN json_type(value) = 'UBIGINT' AND TRY_CAST(value AS BIGINT) BETWEEN 1 AND 253402300799999
               THEN epoch_ms(CAST(value AS BIGINT)) END) AS instants
    FROM job_records
    WHERE job_id IS NOT NULL AND run_id IS NOT NULL
)
SELECT poll_id, position, instance, observed_at, job_id, run_id,
       CASE WHEN life_cycle IN ('RUNNING', 'TERMINATING') THEN 'RUNNING'
            WHEN life_cycle IN ('PENDING', 'QUEUED') THEN 'QUEUED'
            WHEN life_cycle = 'INTERNAL_ERROR' THEN 'FAILURE'
            WHEN life_cycle = 'SKIPPED' THEN 'SKIPPED'
            WHEN life_cycle = 'TERMINATED' AND result IN ('FAILED', 'TIMEDOUT') THEN 'FAILURE'
            WHEN life_cycle = 'TERMINATED' AND result IS NOT NULL THEN result
            ELSE 'UNKNOWN' END AS status,
       instants[1] AS start_time, instants[2] AS end_time,
       CASE WHEN json_type(record, '$.run_name') = 'VARCHAR' THEN record ->> '$.run_name' END AS run_name,
       CASE WHEN json_type(record, '$.run_page_url') = 'VARCHAR' THEN record ->> '$.run_page_url' END AS run_url
FROM read
