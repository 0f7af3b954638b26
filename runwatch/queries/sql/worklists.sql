-- The work lists of both platforms.
-- uses: waiting_slots, active_runs, registrations
SELECT platform, job_id, instance, subscription_id, resource_group, data_product,
       'NOT STARTED' AS status, '0' AS run_id, slot AS schedule
FROM waiting_slots
UNION ALL
SELECT platform, job_id, instance, subscription_id, resource_group, data_product, status, run_id, ''
FROM active_runs JOIN registrations USING (platform, job_id, instance)
WHERE tracked
