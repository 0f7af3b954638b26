-- uses: worklists
SELECT job_id, instance, data_product, status, run_id, schedule FROM worklists WHERE platform = 'job'
