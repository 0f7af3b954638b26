-- Each valid slot on each observed day, with its platform's clock and the first run in its window.
-- uses: slot_times, observations
WITH days AS (
    SELECT DISTINCT platform, CAST(observed_at AS DATE) AS observed_on,
           max(observed_at) OVER (PARTITION BY platform) AS clock
    FROM observations
), slots AS (
    SELECT DISTINCT platform, instance, job_id, observed_on + time_of_day AS due_at,
           due_at + stays_due AS closed_at, clock
    FROM slot_times JOIN days USING (platform)
    WHERE time_of_day IS NOT NULL
)
SELECT slots.*, run_id, start_time
FROM slots
LEFT JOIN observations AS seen
       ON seen.platform = slots.platform AND seen.instance = slots.instance AND seen.job_id = slots.job_id
      AND start_time BETWEEN due_at AND closed_at
QUALIFY row_number() OVER (
    PARTITION BY slots.platform, slots.instance, slots.job_id, due_at ORDER BY start_time, run_id) = 1
