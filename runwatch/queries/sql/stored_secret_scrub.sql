WITH parsed AS (
    SELECT run_id, job_parameters, CASE WHEN json_valid(job_parameters) THEN
               CASE WHEN json_type(job_parameters) = 'OBJECT' THEN job_parameters END END AS body
    FROM runs
), tokens AS (
    SELECT *, sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER (PARTITION BY run_id ORDER BY place) AS depth
    FROM (SELECT run_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
          FROM (SELECT run_id, regexp_extract_all(body, '"(?:[^"\\]|\\.)*"|[^"]') AS parts FROM parsed))
), members AS (
    SELECT run_id, number, string_agg(token, '' ORDER BY place) AS text
    FROM (SELECT *, count_if(is_cut) OVER (PARTITION BY run_id ORDER BY place) AS number
          FROM (SELECT *, depth = 0 OR (depth = 1 AND token IN ('{', ',')) AS is_cut FROM tokens))
    WHERE NOT is_cut
    GROUP BY ALL
), fields AS (
    SELECT *, json_keys('{' || text || '}')[1] AS name,
           regexp_matches(lower(name), 'password|secret|token|api_key|apikey|auth|credential')
           AND CAST(json_extract('{' || text || '}', '$.*')[1] AS VARCHAR) <> '"***MASKED***"' AS exposed
    FROM members
), rewritten AS (
    SELECT run_id, CAST(count(DISTINCT name) FILTER (exposed) AS INTEGER) AS exposed_fields,
           '{' || string_agg(if(exposed, regexp_extract(text, '"(?:[^"\\]|\\.)*"') || ':"***MASKED***"', text),
                             ',' ORDER BY number) || '}' AS text
    FROM fields
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN coalesce(job_parameters, '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'unreadable'
            WHEN exposed_fields > 0 THEN 'masked'
            ELSE 'clean' END AS outcome,
       coalesce(exposed_fields, 0) AS masked_count,
       CASE outcome WHEN 'masked' THEN text WHEN 'unreadable' THEN NULL ELSE job_parameters END AS job_parameters
FROM parsed LEFT JOIN rewritten USING (run_id)
