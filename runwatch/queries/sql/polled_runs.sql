-- The runs that the two monitors poll, each with its details and the first slot that matched it.
-- uses: flow_slot_matches, job_slot_matches, unlogged_slots, open_run_refresh, feed_snapshot, detailed_observations
WITH wanted AS (
    SELECT platform, run_id, schedule, position AS place
    FROM (SELECT 'flow' AS platform, * FROM flow_slot_matches UNION ALL SELECT 'job', * FROM job_slot_matches)
    JOIN unlogged_slots USING (platform, instance, job_id, schedule)
    UNION ALL
    SELECT platform, run_id, '', NULL FROM open_run_refresh
)
SELECT seen.*, schedule
FROM wanted
JOIN feed_snapshot USING (platform, run_id)
JOIN detailed_observations AS seen USING (platform, run_id, poll_id, position)
QUALIFY row_number() OVER (PARTITION BY platform, run_id ORDER BY place NULLS LAST, schedule) = 1
