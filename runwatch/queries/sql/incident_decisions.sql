-- uses: flow_failure_routing, logged_incidents
WITH logged AS (
    SELECT *, true AS incidents_on FROM logged_incidents
    QUALIFY row_number() OVER (PARTITION BY instance, job_id, local_day ORDER BY opened_at, incident NULLS LAST) = 1
), compared AS (
    SELECT run_id, instance, job_id, local_day, incidents_on, incident AS logged_incident,
           CASE WHEN incidents_on AND opened_at IS NULL THEN first_value(run_id) OVER (
               PARTITION BY instance, job_id, local_day ORDER BY detected_at, run_id) END AS opened_by
    FROM (SELECT *, CAST(detected_at + INTERVAL 330 MINUTE AS DATE) AS local_day FROM flow_failure_routing)
    LEFT JOIN logged USING (instance, job_id, local_day, incidents_on)
)
SELECT run_id, instance, job_id, local_day,
       CASE WHEN NOT incidents_on THEN 'DISABLED' WHEN opened_by = run_id THEN 'NEW' ELSE 'DUPLICATE' END AS decision,
       logged_incident, opened_by,
       CASE WHEN opened_by IS NULL THEN logged_incident
            ELSE 'INC-' || md5(concat_ws('/', length(instance), instance, job_id, local_day)) END AS incident
FROM compared
