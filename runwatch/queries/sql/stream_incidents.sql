-- uses: first_flow_failures
SELECT instance, job_id, CAST(detected_at + INTERVAL 330 MINUTE AS DATE) AS local_day,
       first(run_id ORDER BY detected_at, run_id) AS opened_by, min(detected_at) AS opened_at,
       count(*) AS failure_count, data_product, owner
FROM first_flow_failures
WHERE incidents_on
GROUP BY ALL
