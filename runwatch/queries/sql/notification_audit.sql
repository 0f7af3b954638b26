-- uses: recorded_runs, logged_incidents
SELECT DISTINCT 'missing_alert' AS finding, run_id AS subject, CAST(NULL AS VARCHAR) AS instance,
       CAST(NULL AS DATE) AS local_day, CAST(0 AS BIGINT) AS entries
FROM (SELECT * FROM recorded_runs ANTI JOIN alert_log USING (run_id)) AS run
JOIN job_registry AS job ON job.job_id = run.job_id AND job.workspace_id = run.instance
WHERE upper(status) IN ('FAILURE', 'FAILED') AND run_id IS NOT NULL
UNION ALL
SELECT 'repeated_alert', run_id, NULL, NULL, count(*)
FROM alert_log WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_incident', job_id, instance, local_day, count(DISTINCT incident)
FROM logged_incidents
WHERE instance IS NOT NULL AND job_id IS NOT NULL AND local_day IS NOT NULL
GROUP BY job_id, instance, local_day
HAVING count(DISTINCT incident) > 1
