-- The first failed observation of each run of a tracked job that the alert log lacks.
-- uses: job_feed_ingest, job_error_messages, tracked_jobs
SELECT *
FROM job_feed_ingest
JOIN job_error_messages USING (poll_id, position, job_id, run_id)
JOIN (SELECT job_id, instance, min(nullif(data_product, '')) AS product
      FROM tracked_jobs WHERE platform = 'job' GROUP BY ALL) USING (job_id, instance)
WHERE run_id NOT IN (SELECT run_id FROM alert_log WHERE run_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at, poll_id, position) = 1
