-- uses: incident_decisions, flow_failure_routing, flow_run_links
WITH opened AS (
    SELECT *, coalesce(nullif(data_product, ''), 'Unknown') AS product, strftime(local_day, '%d-%b-%Y') AS failed_on
    FROM incident_decisions
    JOIN flow_failure_routing USING (run_id, instance, job_id)
    JOIN flow_run_links USING (run_id, instance, job_id)
    WHERE decision = 'NEW'
), tickets AS (
    SELECT run_id,
           format('{} | {} has failed on {}. Please take action.', product, job_id, failed_on) AS short_description,
           concat_ws(chr(10), 'Data Product: ' || product, 'Pipeline: ' || job_id, 'Instance: ' || instance,
                     'Failed On: ' || failed_on, '', 'Error Message:', coalesce(error_message, ''), '',
                     'Run URL: ' || coalesce(run_url, '')) AS description,
           config_item AS cmdb_ci, nullif(assignee_id, '') AS assigned_to, '3 - low' AS urgency, '3 - low' AS impact
    FROM opened
)
SELECT *, replace(CAST(json_object(
    'short_description', short_description, 'description', description, 'cmdb_ci', cmdb_ci,
    'assigned_to', assigned_to, 'urgency', urgency, 'impact', impact, 'caller_id', 'runwatch',
    'contact_type', 'Monitoring', 'category', 'Data', 'subcategory', 'Scheduled runs',
    'business_service', 'Data platform', 'assignment_group', 'Operations', 'work_notes', 'Opened by runwatch'
) AS VARCHAR), ',"assigned_to":null', '') AS payload
FROM tickets
