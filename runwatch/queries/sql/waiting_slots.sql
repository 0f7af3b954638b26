-- Due slots without a run recorded today, repeats included.
-- uses: slot_times
SELECT *, CASE WHEN time_of_day <= INTERVAL 22 HOUR THEN TIMESTAMP '2025-03-18' + time_of_day
               ELSE TIMESTAMP '2025-03-17' + time_of_day END AS anchor
FROM slot_times AS due
WHERE TIMESTAMP '2025-03-18 22:00:00' <= anchor + stays_due
  AND NOT EXISTS (
      SELECT 1 FROM runs
      WHERE runs.job_id = due.job_id AND runs.instance = due.instance
        AND trim(runs.schedule, ' ') = due.slot AND runs.as_of_date = DATE '2025-03-18')
