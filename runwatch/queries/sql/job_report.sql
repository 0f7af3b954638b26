-- uses: registrations, started_jobs
SELECT trim(listed.job_id, ' ') AS job_id, job_type AS platform, instance, job_url,
       CASE WHEN listed.platform = 'flow' THEN listed.job_id ELSE job_name END AS job_name,
       data_product, is_tracking, schedule,
       CASE WHEN trim(listed.job_id, ' ') IN (FROM started_jobs) THEN 'N' ELSE 'Y' END AS not_started_flag,
       estimated_duration
FROM registrations AS listed
