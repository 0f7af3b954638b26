-- uses: flow_records
WITH typed AS (
    SELECT *, list_transform(times, lambda text: CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        THEN date_trunc('millisecond', timezone('UTC', TRY_CAST(
            text || CASE WHEN regexp_matches(text, 'T.*[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)))
    END) AS instants
    FROM flow_records
    WHERE job_id IS NOT NULL AND run_id IS NOT NULL
)
SELECT poll_id, instance, observed_at, job_id, run_id,
       CASE WHEN reported = 'SUCCEEDED' THEN 'SUCCESS'
            WHEN reported = 'FAILED' THEN 'FAILURE'
            WHEN reported IN ('INPROGRESS', 'IN PROGRESS') THEN 'RUNNING'
            ELSE reported END AS status,
       instants[1] AS start_time, instants[2] AS end_time, instants[3] AS updated_at,
       CASE WHEN status = 'FAILURE'
            THEN nullif(coalesce(message, 'No failure message available'), '') END AS error_message
FROM typed
