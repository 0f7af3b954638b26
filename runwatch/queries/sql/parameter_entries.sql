-- Each masked parameter of each observation, with the first place at which a list names it.
-- uses: flow_records, job_records
WITH reported AS (
    SELECT platform, poll_id, position, run_id, parameters
    FROM (SELECT 'flow' AS platform, 0 AS position, *, json_extract(record, '$.parameters') AS parameters
          FROM flow_records
          UNION ALL BY NAME
          SELECT 'job' AS platform, *, json_extract(record, '$.job_parameters') AS parameters FROM job_records)
    WHERE job_id IS NOT NULL AND run_id IS NOT NULL
), items AS (
    SELECT *, unnest(json_extract(parameters, '$[*]')) AS item,
           generate_subscripts(json_extract(parameters, '$[*]'), 1) - 1 AS place
    FROM reported
    WHERE json_type(parameters) = 'ARRAY'
), entries AS (
    SELECT *, unnest(json_keys(parameters)) AS name, unnest(json_extract(parameters, '$.*')) AS value
    FROM reported WHERE json_type(parameters) = 'OBJECT'
    UNION ALL BY NAME
    SELECT *, 'value' AS name, parameters AS value
    FROM reported WHERE json_type(parameters) NOT IN ('OBJECT', 'ARRAY', 'NULL')
    UNION ALL BY NAME
    SELECT *,
           coalesce(list_filter(json_extract(item, ['$.name', '$.key', '$.parameter_key', '$.parameterKey']),
                                lambda text: json_type(text) = 'VARCHAR' AND (text ->> '$') <> '')[1] ->> '$',
                    'param_' || place) AS name,
           CASE WHEN json_type(item) <> 'OBJECT' THEN item
                WHEN json_type(item, '$.value') <> 'NULL' THEN item -> '$.value'
                WHEN json_type(item, '$.default') <> 'NULL' THEN item -> '$.default'
                WHEN len(json_keys(item)) = 1 THEN json_extract(item, '$.*')[1]
                ELSE 'null' END AS value
    FROM items
), hidden AS (
    SELECT *, regexp_matches(lower(name), 'password|secret|token|api_key|apikey|auth|credential') AS masked,
           CASE WHEN masked THEN to_json('***MASKED***') ELSE value END AS shown,
           min(place) OVER (PARTITION BY platform, poll_id, position, name) AS first_place
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY platform, poll_id, position, name ORDER BY place DESC) = 1
)
SELECT platform, poll_id, position, name, run_id, masked,
       CASE WHEN json_type(shown) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN shown ->> '$' END AS value_text,
       CAST(json_normalize(shown) AS VARCHAR) AS value_json, first_place
FROM hidden
