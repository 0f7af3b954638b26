-- uses: incident_decisions, flow_failure_routing, flow_run_links
WITH alerts AS (
    SELECT run_id, instance, job_id, decision,
           CASE decision WHEN 'DISABLED' THEN 'Incident creation is disabled'
                         WHEN 'DUPLICATE' THEN 'Incident already created today - ' || coalesce(incident, '')
                         ELSE incident END AS incident_label,
           coalesce(error_message, '') AS error_message, data_product, owner, run_url
    FROM incident_decisions
    JOIN flow_failure_routing USING (run_id, instance, job_id)
    JOIN flow_run_links USING (run_id, instance, job_id)
)
SELECT *, CAST(json_object(
    'incidentNumber', incident_label, 'source', 'flow', 'factoryName', instance, 'pipelineName', job_id,
    'errorMessage', error_message, 'dataProduct', data_product, 'pocName', owner, 'runUrl', run_url
) AS VARCHAR) AS payload
FROM alerts
