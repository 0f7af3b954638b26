-- uses: slot_times
SELECT platform, job_id, instance, position, slot,
       CASE WHEN time_of_day <= INTERVAL 10 MINUTE THEN TIMESTAMP '2025-03-19' + time_of_day
            ELSE TIMESTAMP '2025-03-18' + time_of_day END AS anchor,
       coalesce(TIMESTAMP '2025-03-19 00:10:00' <= anchor + stays_due, false) AS is_due
FROM slot_times
