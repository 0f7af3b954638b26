-- The route of each registered flow.
WITH flows AS (
    SELECT data_factory AS instance, pipeline_name AS job_id, data_product,
           coalesce(incident_creation = 1, false) AS incidents_on,
           CASE WHEN data_product IN (SELECT data_product FROM product_config) THEN 'product'
                WHEN 'Default' IN (SELECT data_product FROM product_config) THEN 'default'
                ELSE 'none' END AS route
    FROM flow_registry
    QUALIFY row_number() OVER (PARTITION BY instance, job_id ORDER BY incidents_on DESC, data_product NULLS LAST) = 1
)
SELECT flows.*, coalesce(nullif(owner, ''), 'Operations') AS owner, assignee_id, config_item
FROM flows
LEFT JOIN product_config AS product
       ON product.data_product = CASE WHEN route = 'product' THEN flows.data_product ELSE 'Default' END
