-- Each distinct row of the flow feed with its text fields.
WITH landed AS (
    SELECT DISTINCT poll_id, instance, timezone('UTC', observed_at) AS observed_at,
           CASE WHEN json_valid(payload) THEN payload END AS record
    FROM flow_feed
), texts AS (
    SELECT *, list_transform(
        json_extract(record, ['$.pipeline_name', '$.run_id', '$.status', '$.message',
                              '$.run_start', '$.run_end', '$.last_updated']),
        lambda value: CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END) AS fields
    FROM landed
)
SELECT poll_id, instance, observed_at, record, nullif(fields[1], '') AS job_id, nullif(fields[2], '') AS run_id,
       upper(fields[3]) AS reported, fields[4] AS message, fields[5:7] AS times
FROM texts
