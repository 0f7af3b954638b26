-- uses: recorded_runs
WITH spans AS (
    SELECT instance, run_id, min(start_time) AS started, max(end_time) AS ended
    FROM recorded_runs
    WHERE instance IS NOT NULL AND run_id IS NOT NULL AND end_time > start_time
    GROUP BY ALL
), loads AS (
    SELECT run.instance, run.run_id, run.started, count(*) AS under_way
    FROM spans AS run
    JOIN spans AS other ON other.instance = run.instance AND other.started <= run.started AND run.started < other.ended
    GROUP BY ALL
)
SELECT instance, CAST(started AS DATE) AS start_date, count(*) AS runs_started, max(under_way) AS peak_runs,
       first(started ORDER BY under_way DESC, started) AS peak_at
FROM loads
GROUP BY ALL
