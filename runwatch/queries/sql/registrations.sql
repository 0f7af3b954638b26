-- Both registries in one shape.
SELECT *, coalesce(job_type = platform AND is_tracking = 'Y', false) AS tracked
FROM (
    SELECT 'flow' AS platform, * RENAME (pipeline_name AS job_id, data_factory AS instance) FROM flow_registry
    UNION ALL BY NAME
    SELECT 'job' AS platform, * RENAME (workspace_id AS instance) FROM job_registry)
