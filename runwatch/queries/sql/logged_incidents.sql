-- The incident log with plain UTC times and the local day.
SELECT instance, job_id, incident, timezone('UTC', created_at) AS opened_at,
       CAST(opened_at + INTERVAL 330 MINUTE AS DATE) AS local_day
FROM incident_log
