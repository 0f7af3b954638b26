-- uses: schedule_slots
SELECT platform, job_id, instance, slot AS schedule, anchor FROM schedule_slots WHERE is_due
