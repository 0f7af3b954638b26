-- uses: active_runs, feed_snapshot
SELECT platform, run_id, stored.job_id, instance, stored.status AS stored_status, seen.status, seen.end_time,
       seen.status IS DISTINCT FROM upper(stored.status) AS changed
FROM active_runs AS stored JOIN feed_snapshot AS seen USING (platform, run_id, instance)
