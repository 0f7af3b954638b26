-- Each run of the snapshot with itself and every distinct flow run above it, one step at a time.
-- uses: feed_snapshot, run_parameters_masked
WITH RECURSIVE links AS (
    SELECT seen.platform, seen.run_id, parent.run_id AS parent_id
    FROM feed_snapshot AS seen
    LEFT JOIN (SELECT * FROM run_parameters_masked WHERE name = 'parent_run_id') USING (platform, poll_id, position)
    LEFT JOIN feed_snapshot AS parent ON parent.platform = 'flow' AND parent.run_id = value_text
), walks AS (
    SELECT platform, run_id, platform AS reached_platform, run_id AS reached_id, parent_id,
           CASE WHEN platform = 'flow' THEN [run_id] ELSE [] END AS passed, 0 AS distance
    FROM links
    UNION ALL
    SELECT walks.platform, walks.run_id, links.platform, links.run_id, links.parent_id,
           list_append(passed, links.run_id), distance + 1
    FROM walks JOIN links ON links.platform = 'flow' AND links.run_id = walks.parent_id
    WHERE NOT list_contains(passed, links.run_id)
)
SELECT walks.platform, walks.run_id, distance, parent_id IS NULL AS is_root, reached AS ancestor
FROM walks JOIN feed_snapshot AS reached ON reached.platform = reached_platform AND reached.run_id = reached_id
