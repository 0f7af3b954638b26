-- uses: flow_feed_ingest
WITH located AS (
    SELECT data_factory AS instance, pipeline_name AS job_id, subscription_id, resource_group
    FROM flow_registry
    WHERE subscription_id IS NOT NULL AND resource_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_factory, pipeline_name ORDER BY subscription_id, resource_group) = 1
)
SELECT DISTINCT instance, job_id, run_id,
       'https://flows.example/runs/' || run_id || '?factory=/subscriptions/' || subscription_id
           || '/resourceGroups/' || resource_group || '/factories/' || instance AS run_url
FROM flow_feed_ingest LEFT JOIN located USING (instance, job_id)
