-- uses: registrations
SELECT platform, job_id, instance, data_product, schedule, job_type, is_tracking, estimated_duration, incident_creation
FROM registrations
