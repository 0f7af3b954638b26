-- The first failed observation of each run of a registered flow, with its route.
-- uses: flow_feed_ingest, flow_routes
SELECT run_id, instance, job_id, observed_at AS detected_at, error_message, data_product, incidents_on, route,
       owner, assignee_id, config_item
FROM (SELECT * FROM flow_feed_ingest WHERE status = 'FAILURE'
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at, poll_id) = 1)
JOIN flow_routes USING (instance, job_id)
