-- Observations with the parameters, link and error that are stored for them.
-- uses: observations, parameter_entries, job_error_messages, flow_run_links
WITH parameters AS (
    SELECT platform, poll_id, position,
           '{' || string_agg(to_json(name) || ':' || value_json, ',' ORDER BY first_place, name) || '}' AS text
    FROM parameter_entries
    GROUP BY ALL
)
SELECT seen.* EXCLUDE (run_url, error_message),
       CASE WHEN platform = 'flow' THEN link.run_url ELSE coalesce(seen.run_url, '') END AS run_url,
       coalesce(parameters.text, CASE WHEN platform = 'flow' THEN '{}' ELSE '' END) AS job_parameters,
       coalesce(error.error_code, '') AS error_code,
       coalesce(error.error_message, seen.error_message) AS error_message
FROM observations AS seen
LEFT JOIN parameters USING (platform, poll_id, position)
LEFT JOIN (SELECT 'flow' AS platform, * FROM flow_run_links) AS link USING (platform, instance, job_id, run_id)
LEFT JOIN (SELECT 'job' AS platform, * FROM job_error_messages) AS error USING (platform, poll_id, position)
