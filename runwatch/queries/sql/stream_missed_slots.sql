-- uses: slot_outcomes
SELECT platform, instance, job_id, due_at, closed_at FROM slot_outcomes WHERE run_id IS NULL AND closed_at < clock
