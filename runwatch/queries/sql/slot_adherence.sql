-- uses: slot_outcomes
SELECT platform, instance, job_id, due_at, run_id, date_sub('second', due_at, start_time) AS delay_seconds,
       run_id IS NULL AS missed
FROM slot_outcomes
WHERE due_at <= clock
