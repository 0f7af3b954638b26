-- uses: feed_snapshot
SELECT platform, instance, job_id,
       CAST(row_number() OVER (
           PARTITION BY platform, instance, job_id
           ORDER BY CASE WHEN platform = 'flow' THEN updated_at ELSE start_time END DESC NULLS LAST, run_id DESC
       ) AS INTEGER) AS recency,
       run_id, status, start_time, updated_at
FROM feed_snapshot
QUALIFY recency <= 10
