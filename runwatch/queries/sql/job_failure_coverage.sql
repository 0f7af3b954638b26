-- uses: feed_snapshot, run_ancestors
WITH above AS (
    SELECT *, distance > 0 AND ancestor.status = 'FAILURE' AND EXISTS (
        SELECT 1 FROM flow_registry
        WHERE pipeline_name = ancestor.job_id AND data_factory = ancestor.instance AND incident_creation = 1) AS covers
    FROM run_ancestors
)
SELECT run_id, instance, job_id, max(distance) AS ancestor_count,
       arg_min(ancestor.run_id, distance) FILTER (covers) AS covered_by, min(distance) FILTER (covers) AS distance
FROM feed_snapshot JOIN above USING (platform, run_id)
WHERE platform = 'job' AND status = 'FAILURE'
GROUP BY run_id, instance, job_id
