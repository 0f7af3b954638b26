-- uses: feed_snapshot
WITH successes AS (
    SELECT * FROM feed_snapshot
    WHERE status = 'SUCCESS' AND start_time IS NOT NULL AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platform, instance, job_id, start_time ORDER BY run_id) = 1
)
SELECT failure.platform, failure.run_id, failure.instance, failure.job_id, failure.end_time AS failed_at,
       success.run_id AS recovered_by, success.end_time AS recovered_at,
       CAST(floor((epoch_ms(recovered_at) - epoch_ms(failed_at)) / 1000) AS BIGINT) AS recovery_seconds
FROM feed_snapshot AS failure
ASOF LEFT JOIN successes AS success
       ON success.platform = failure.platform AND success.instance = failure.instance
      AND success.job_id = failure.job_id AND failure.end_time <= success.start_time
WHERE failure.status = 'FAILURE' AND failure.end_time IS NOT NULL
