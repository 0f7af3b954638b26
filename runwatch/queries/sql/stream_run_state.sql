-- uses: live_runs, observations
WITH seen AS (
    SELECT run_id, first(observations ORDER BY observed_at, platform, poll_id, position) AS earliest,
           last(observations ORDER BY observed_at, platform, poll_id, position) AS latest
    FROM observations
    GROUP BY run_id
), stored AS (
    SELECT *, latest.observed_at >= coalesce(modified_at, latest.observed_at) AS updated
    FROM live_runs LEFT JOIN seen USING (run_id)
)
SELECT run_id, job_id, instance, CASE WHEN updated THEN latest.status ELSE status END AS status, start_time,
       CASE WHEN updated THEN latest.end_time ELSE end_time END AS end_time, created_at,
       CASE WHEN updated THEN latest.observed_at ELSE modified_at END AS modified_at, as_of_date
FROM stored
UNION ALL
SELECT run_id, earliest.job_id, earliest.instance, latest.status, earliest.start_time, latest.end_time,
       earliest.observed_at, latest.observed_at, CAST(earliest.observed_at AS DATE)
FROM seen ANTI JOIN live_runs USING (run_id)
