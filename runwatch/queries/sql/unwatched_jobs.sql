-- uses: feed_snapshot, registrations, tracked_jobs
SELECT platform, instance, job_id, CASE WHEN registered THEN 'not_tracked' ELSE 'unregistered' END AS reason,
       count(*) AS run_count, count(*) FILTER (status = 'FAILURE') AS failure_count, max(start_time) AS last_start
FROM (SELECT * FROM feed_snapshot ANTI JOIN tracked_jobs USING (platform, instance, job_id))
LEFT JOIN (SELECT DISTINCT platform, instance, job_id, true AS registered FROM registrations)
     USING (platform, instance, job_id)
GROUP BY ALL
