-- Live runs and a week of history with local times and durations.
-- uses: live_runs, archived_runs
WITH recent AS (
    SELECT *, CASE WHEN end_time IS NULL OR upper(status) IN ('RUNNING', 'INPROGRESS', 'QUEUED')
                   THEN TIMESTAMP '2025-03-18 22:00:00' ELSE end_time END AS measured_to,
           CASE WHEN regexp_full_match(schedule, ' *[0-9]{1,2}(:[0-9]{1,2}){1,2} *')
                THEN CAST(string_split(trim(schedule) || ':0', ':') AS INTEGER[]) END AS parts
    FROM live_runs
    UNION ALL BY NAME
    SELECT *, end_time AS measured_to FROM archived_runs WHERE as_of_date >= DATE '2025-03-11'
)
SELECT instance, job_id, run_id, status, CAST(start_time + INTERVAL 330 MINUTE AS DATE) AS report_date,
       start_time + INTERVAL 330 MINUTE AS start_local, end_time + INTERVAL 330 MINUTE AS end_local,
       CASE WHEN parts[1] < 24 AND parts[2] < 60 AND parts[3] < 60
            THEN CAST(make_time(parts[1], parts[2], parts[3]) + INTERVAL 330 MINUTE AS VARCHAR) END AS schedule_local,
       date_diff('minute', start_time, measured_to) AS duration_minutes, run_url, as_of_date
FROM recent
