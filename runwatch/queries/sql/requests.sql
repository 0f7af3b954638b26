-- Each distinct registration request with its fields: all of them, those that are text, and the integers.
WITH parsed AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', requested_at) AS requested_at),
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM registration_requests
)
SELECT *, json_keys(body) AS given,
       map(given, list_transform(json_extract(body, '$.*'), lambda value:
           CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END)) AS texts,
       map(given, list_transform(json_extract(body, '$.*'), lambda value:
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value AS INTEGER) END)) AS integers
FROM parsed
