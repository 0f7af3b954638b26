-- uses: unlogged_slots, feed_snapshot
SELECT instance, job_id, schedule, anchor, run_id, status, start_time
FROM unlogged_slots JOIN feed_snapshot USING (platform, instance, job_id)
WHERE platform = 'flow' AND start_time >= anchor
  AND updated_at BETWEEN TIMESTAMP '2025-03-16 22:00:00' AND TIMESTAMP '2025-03-18 22:00:00'
QUALIFY row_number() OVER (PARTITION BY instance, job_id, schedule ORDER BY updated_at DESC, run_id DESC) = 1
