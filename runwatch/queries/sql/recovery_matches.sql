-- Every pair of a failure and a candidate, and then the failures choosing one after the other.
-- uses: open_failures, feed_snapshot, latest_runs
WITH RECURSIVE failures AS (
    SELECT *, row_number() OVER (PARTITION BY platform, instance, job_id ORDER BY cutoff, run_id) AS turn
    FROM open_failures
), offers AS (
    SELECT platform, failures.run_id,
           list(seen.run_id ORDER BY CASE WHEN platform = 'job' THEN recency END, seen.start_time, seen.run_id) AS ids
    FROM failures
    JOIN (SELECT feed_snapshot.*, recency FROM feed_snapshot LEFT JOIN latest_runs USING (platform, run_id)) AS seen
         USING (platform, instance, job_id)
    WHERE status = 'SUCCESS' AND start_time >= cutoff AND seen.run_id NOT IN (SELECT run_id FROM runs)
      AND CASE WHEN platform = 'flow' THEN updated_at BETWEEN cutoff AND TIMESTAMP '2025-03-18 22:00:00'
               ELSE recency IS NOT NULL END
    GROUP BY ALL
), queue AS (
    SELECT failures.*, coalesce(ids, []) AS candidates FROM failures LEFT JOIN offers USING (platform, run_id)
), choices AS (
    SELECT DISTINCT platform, instance, job_id, CAST(0 AS BIGINT) AS turn, CAST([] AS VARCHAR[]) AS taken FROM queue
    UNION ALL
    SELECT platform, instance, job_id, queue.turn,
           list_append(taken, list_filter(candidates, lambda id: NOT list_contains(taken, id))[1])
    FROM choices JOIN queue USING (platform, instance, job_id)
    WHERE queue.turn = choices.turn + 1
), chosen AS (
    SELECT queue.*, taken[-1] AS rerun_id FROM queue JOIN choices USING (platform, instance, job_id, turn)
)
SELECT chosen.platform, chosen.run_id, chosen.job_id, chosen.instance, cutoff, len(candidates) AS candidate_count,
       rerun_id, rerun.start_time AS rerun_start, rerun.end_time AS rerun_end
FROM chosen LEFT JOIN feed_snapshot AS rerun ON rerun.platform = chosen.platform AND rerun.run_id = rerun_id
