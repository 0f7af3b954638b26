-- uses: accepted_requests
WITH stored AS (
    SELECT 'flow' AS platform, * RENAME (pipeline_name AS job_id, data_factory AS instance) FROM flow_registry
    UNION ALL BY NAME SELECT 'job' AS platform, * RENAME (workspace_id AS instance) FROM job_registry
), assignments AS (
    SELECT platform, job_id, instance, name, {'text': texts[name], 'number': integers[name]} AS value
    FROM (SELECT *, unnest(assigned) AS name FROM accepted_requests)
    QUALIFY row_number() OVER (PARTITION BY kind, job_id, instance, name ORDER BY requested_at DESC, request_id DESC) = 1
), changes AS (
    SELECT platform, job_id, instance, arg_max(request_id, (requested_at, request_id)) AS request_id
    FROM accepted_requests GROUP BY ALL
), changed AS (
SELECT platform, job_id, instance,
       if('subscription_id' IN latest, latest['subscription_id'].text, subscription_id) AS subscription_id,
       if('resource_group' IN latest, latest['resource_group'].text, resource_group) AS resource_group,
       if('data_product' IN latest, latest['data_product'].text, data_product) AS data_product,
       if('schedule' IN latest, latest['schedule'].text, schedule) AS schedule,
       if('job_type' IN latest, latest['job_type'].text, job_type) AS job_type,
       if('is_tracking' IN latest, latest['is_tracking'].text, is_tracking) AS is_tracking,
       if('job_url' IN latest, latest['job_url'].text, job_url) AS job_url,
       if('job_name' IN latest, latest['job_name'].text, job_name) AS job_name,
       if('estimated_duration' IN latest, latest['estimated_duration'].number, estimated_duration) AS estimated_duration,
       if('incident_creation' IN latest, latest['incident_creation'].number, incident_creation) AS incident_creation,
       request_id
FROM stored
LEFT JOIN changes USING (platform, job_id, instance)
LEFT JOIN (SELECT platform, job_id, instance, map(list(name), list(value)) AS latest FROM assignments GROUP BY ALL)
    USING (platform, job_id, instance)
)
SELECT *, coalesce(job_type = platform AND is_tracking = 'Y', false) AS tracked FROM changed
