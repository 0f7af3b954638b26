-- uses: requests
SELECT data_product, owner, assignee_id, config_item, CAST(NULL AS BIGINT) AS request_id FROM product_config
UNION ALL
SELECT texts['data_product'] AS name, texts['owner'], texts['assignee_id'], texts['config_item'], request_id
FROM requests
WHERE kind = 'product' AND name IS NOT NULL AND name NOT IN (SELECT data_product FROM product_config)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY requested_at, request_id) = 1
