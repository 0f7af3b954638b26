-- uses: recorded_runs
WITH spans AS (
    SELECT instance, job_id, run_id, min(start_time) AS started, max(end_time) AS ended
    FROM recorded_runs
    WHERE run_id IS NOT NULL AND end_time > start_time
    GROUP BY ALL
)
SELECT instance, job_id, run.run_id, run.started AS start_time, earlier.run_id AS earlier_run_id,
       date_sub('second', run.started, least(run.ended, earlier.ended)) AS overlap_seconds
FROM spans AS run JOIN spans AS earlier USING (instance, job_id)
WHERE (earlier.started, earlier.run_id) < (run.started, run.run_id) AND run.started < earlier.ended
QUALIFY row_number() OVER (
    PARTITION BY instance, job_id, run.run_id ORDER BY earlier.ended DESC, earlier.run_id DESC) = 1
