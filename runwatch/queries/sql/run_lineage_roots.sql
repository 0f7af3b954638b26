-- uses: feed_snapshot, run_ancestors
SELECT platform, run_id, job_id, ancestor.run_id AS root_run_id, ancestor.job_id AS root_job_id, distance AS depth
FROM feed_snapshot LEFT JOIN (SELECT * FROM run_ancestors WHERE is_root) USING (platform, run_id)
