-- uses: recorded_runs, logged_incidents, registrations
WITH happenings AS (
    SELECT instance, job_id, CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS local_day, run_id, status
    FROM recorded_runs WHERE upper(status) IN ('SUCCESS', 'FAILURE', 'FAILED')
    UNION ALL BY NAME
    SELECT instance, job_id, local_day, incident FROM logged_incidents
), products AS (
    SELECT instance, job_id, min(nullif(data_product, '')) AS product FROM registrations GROUP BY ALL
)
SELECT coalesce(product, 'Unknown') AS data_product, CAST(date_trunc('week', local_day) AS DATE) AS week_start,
       count(DISTINCT run_id) AS finished_runs,
       count(DISTINCT run_id) FILTER (upper(status) <> 'SUCCESS') AS failed_runs,
       failed_runs / nullif(finished_runs, 0) AS failure_rate, count(DISTINCT incident) AS incidents
FROM happenings LEFT JOIN products USING (instance, job_id)
WHERE local_day IS NOT NULL
GROUP BY data_product, week_start
HAVING finished_runs + incidents > 0
