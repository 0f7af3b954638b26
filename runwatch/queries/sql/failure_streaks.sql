-- uses: recorded_runs
WITH finished AS (
    SELECT instance, job_id, run_id, min(start_time) AS started, bool_or(upper(status) <> 'SUCCESS') AS failed
    FROM recorded_runs
    WHERE upper(status) IN ('SUCCESS', 'FAILURE', 'FAILED')
      AND instance IS NOT NULL AND job_id IS NOT NULL AND run_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance, job_id ORDER BY started, run_id) AS place,
           row_number() OVER (PARTITION BY instance, job_id, failed ORDER BY started, run_id) AS place_in_kind,
           count(*) OVER (PARTITION BY instance, job_id) AS total
    FROM finished
)
SELECT instance, job_id, arg_min(run_id, place) AS first_run_id, min(started) AS first_start,
       max(started) AS last_start, count(*) AS run_count, max(place) = max(total) AS ongoing
FROM numbered
WHERE failed
GROUP BY instance, job_id, place - place_in_kind
HAVING count(*) >= 2
