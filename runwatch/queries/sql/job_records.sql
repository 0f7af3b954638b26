-- Each record of each distinct row of the job feed, with its ids and the state that counts.
WITH landed AS (
    SELECT DISTINCT poll_id, instance, timezone('UTC', observed_at) AS observed_at,
           CAST(CASE WHEN json_valid(payload) THEN payload END AS JSON) AS answer
    FROM job_feed
), pages AS (
    SELECT *, CASE WHEN json_type(answer, '$.runs') = 'ARRAY' THEN json_extract(answer, '$.runs[*]')
                   ELSE [answer] END AS page
    FROM landed
), records AS (
    SELECT poll_id, instance, observed_at, unnest(page) AS record,
           CAST(generate_subscripts(page, 1) - 1 AS INTEGER) AS position
    FROM pages
)
SELECT *,
       CASE WHEN json_type(record, '$.job_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN nullif(record ->> '$.job_id', '') END AS job_id,
       CASE WHEN json_type(record, '$.run_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN nullif(record ->> '$.run_id', '') END AS run_id,
       CASE WHEN json_type(record, '$.status.life_cycle_state') = 'VARCHAR'
                 AND (record ->> '$.status.life_cycle_state') <> '' THEN record -> '$.status'
            WHEN json_type(record, '$.state') = 'OBJECT' THEN record -> '$.state'
            ELSE record -> '$.status' END AS state
FROM records
