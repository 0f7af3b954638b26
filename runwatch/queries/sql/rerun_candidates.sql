-- uses: open_failures, feed_snapshot, latest_runs
SELECT DISTINCT platform, instance, job_id, seen.run_id, start_time, end_time
FROM (SELECT feed_snapshot.*, recency FROM feed_snapshot LEFT JOIN latest_runs USING (platform, run_id)) AS seen
JOIN open_failures USING (platform, instance, job_id)
WHERE status = 'SUCCESS' AND start_time >= cutoff AND seen.run_id NOT IN (SELECT run_id FROM runs)
  AND CASE WHEN platform = 'flow' THEN updated_at BETWEEN cutoff AND TIMESTAMP '2025-03-18 22:00:00'
           ELSE recency IS NOT NULL END
