-- uses: observations
SELECT platform, instance, date_trunc('hour', observed_at) AS hour_start, coalesce(status, 'UNKNOWN') AS status,
       count(*) AS observations, count(DISTINCT run_id) AS run_count
FROM observations
GROUP BY ALL
