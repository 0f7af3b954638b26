-- uses: logged_incidents, incident_decisions, flow_failure_routing
SELECT instance, job_id, incident, opened_at AS created_at FROM logged_incidents
UNION ALL
SELECT instance, job_id, incident, detected_at
FROM incident_decisions JOIN flow_failure_routing USING (run_id, instance, job_id)
WHERE decision = 'NEW'
