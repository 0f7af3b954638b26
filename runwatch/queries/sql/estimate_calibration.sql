-- uses: recorded_runs, greatest_estimates
WITH durations AS (
    SELECT DISTINCT instance, job_id, run_id, start_time, end_time, date_diff('minute', start_time, end_time) AS took
    FROM recorded_runs
    WHERE upper(status) = 'SUCCESS' AND run_id IS NOT NULL AND end_time >= start_time
), estimates AS (
    SELECT * FROM greatest_estimates
    QUALIFY row_number() OVER (PARTITION BY instance, job_id ORDER BY estimated_duration DESC NULLS LAST) = 1
)
SELECT instance, job_id, estimated_duration, count(*) AS run_count,
       list(took ORDER BY took)[(run_count + 1) // 2] AS median_minutes,
       list(took ORDER BY took)[(9 * run_count + 9) // 10] AS p90_minutes,
       count(*) FILTER (took > allowed_minutes) AS flagged_count
FROM durations JOIN estimates USING (instance, job_id)
GROUP BY instance, job_id, estimated_duration
