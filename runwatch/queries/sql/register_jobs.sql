-- uses: registrations, requests
SELECT platform, CAST(NULL AS BIGINT) AS request_id, job_id, instance, data_product, schedule, job_type,
       is_tracking, job_name, estimated_duration, incident_creation
FROM registrations
UNION ALL
SELECT kind, request_id,
       texts[CASE WHEN kind = 'flow' THEN 'pipeline_name' ELSE 'job_id' END] AS job_id,
       texts[CASE WHEN kind = 'flow' THEN 'data_factory' ELSE 'workspace_id' END] AS instance,
       texts['data_product'], texts['schedule'],
       CASE WHEN 'job_type' IN given THEN texts['job_type'] ELSE kind END,
       CASE WHEN 'is_tracking' IN given THEN texts['is_tracking'] ELSE 'Y' END,
       texts['job_name'], integers['estimated_duration'],
       CASE WHEN kind = 'job' THEN NULL WHEN 'incident_creation' IN given THEN integers['incident_creation'] ELSE 1 END
FROM requests
WHERE kind IN ('flow', 'job') AND job_id IS NOT NULL AND instance IS NOT NULL
