-- The minutes that each registration allows a run.
-- uses: registrations
SELECT platform, instance, job_id, estimated_duration,
       estimated_duration * CASE WHEN estimated_duration < 120 THEN 1.50
                                 WHEN estimated_duration <= 240 THEN 1.30
                                 ELSE 1.15 END AS allowed_minutes
FROM registrations
