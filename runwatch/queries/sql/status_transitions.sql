-- uses: observations
WITH stays AS (
    SELECT * FROM observations
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY platform, run_id ORDER BY observed_at, poll_id, position)
), moves AS (
    SELECT platform, run_id, status AS from_status, lead(status) OVER in_order AS to_status,
           (epoch_us(lead(observed_at) OVER in_order) - epoch_us(observed_at)) / 1e6 AS stayed
    FROM stays
    WINDOW in_order AS (PARTITION BY platform, run_id ORDER BY observed_at, poll_id, position)
)
SELECT platform, from_status, to_status, count(*) AS transitions, count(DISTINCT run_id) AS run_count,
       avg(stayed) AS mean_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
