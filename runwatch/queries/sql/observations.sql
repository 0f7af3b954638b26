-- The observations of both platforms.
-- uses: flow_feed_ingest, job_feed_ingest
SELECT 'flow' AS platform, 0 AS position, * FROM flow_feed_ingest
UNION ALL BY NAME
SELECT 'job' AS platform, * FROM job_feed_ingest
