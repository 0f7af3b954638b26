-- uses: registrations
SELECT platform, job_id, instance, data_product, schedule FROM registrations WHERE tracked
