-- uses: observations, register_jobs, accepted_requests
WITH failures AS (
    SELECT platform, run_id, instance, job_id, observed_at AS detected_at FROM observations WHERE status = 'FAILURE'
    QUALIFY row_number() OVER (PARTITION BY platform, run_id ORDER BY observed_at, poll_id, position) = 1
), changed AS (
    SELECT failures.*, list(r ORDER BY requested_at, request_id) FILTER (requested_at <= detected_at) AS changes
    FROM failures LEFT JOIN accepted_requests AS r USING (platform, instance, job_id)
    GROUP BY ALL
), settings AS (
    SELECT changed.*,
           list_concat([r.job_type],
               [c.texts['job_type'] FOR c IN changes IF 'job_type' IN c.assigned])[-1] AS job_type,
           list_concat([r.is_tracking],
               [c.texts['is_tracking'] FOR c IN changes IF 'is_tracking' IN c.assigned])[-1] AS is_tracking,
           list_concat([r.data_product],
               [c.texts['data_product'] FOR c IN changes IF 'data_product' IN c.assigned])[-1] AS product,
           list_concat([r.incident_creation],
               [c.integers['incident_creation'] FOR c IN changes IF 'incident_creation' IN c.assigned])[-1] AS flag
    FROM changed
    LEFT JOIN register_jobs AS r
        ON (r.platform, r.instance, r.job_id) = (changed.platform, changed.instance, changed.job_id)
        AND coalesce(r.request_id = changes[1].request_id, r.request_id IS NULL)
    QUALIFY rank() OVER (PARTITION BY changed.platform, run_id ORDER BY r.request_id NULLS FIRST) = 1
)
SELECT platform, run_id, instance, job_id, detected_at, changes[-1].request_id AS request_id,
       coalesce(bool_or(job_type = platform AND is_tracking = 'Y'), false) AS alert,
       coalesce(bool_or(flag = 1), false) AS incidents_on,
       coalesce(min(nullif(product, '')), 'Unknown') AS data_product
FROM settings
GROUP BY ALL
