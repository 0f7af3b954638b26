-- uses: requests
-- Each request that names a flow or job, with the fields that it sets: those of the right type, and explicit nulls.
SELECT *, kind AS platform,
       texts[CASE WHEN kind = 'flow' THEN 'pipeline_name' ELSE 'job_id' END] AS job_id,
       texts[CASE WHEN kind = 'flow' THEN 'data_factory' ELSE 'workspace_id' END] AS instance,
       list_filter(given, lambda name:
           (kind = 'flow' OR name NOT IN ('subscription_id', 'resource_group', 'incident_creation'))
           AND (json_type(body -> name) = 'NULL' OR CASE WHEN name IN ('estimated_duration', 'incident_creation')
                THEN integers[name] IS NOT NULL ELSE texts[name] IS NOT NULL END)) AS assigned
FROM requests
WHERE kind IN ('flow', 'job') AND job_id IS NOT NULL AND instance IS NOT NULL
