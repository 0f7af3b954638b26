-- uses: observations
WITH gaps AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY platform, instance ORDER BY observed_at) AS gap
    FROM observations
    WHERE status = 'FAILURE'
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 15 MINUTE) OVER (
        PARTITION BY platform, instance ORDER BY observed_at) AS burst
    FROM gaps
)
SELECT platform, instance, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(DISTINCT run_id) AS run_count, count(DISTINCT job_id) AS job_count
FROM numbered
GROUP BY platform, instance, burst
HAVING job_count >= 2
