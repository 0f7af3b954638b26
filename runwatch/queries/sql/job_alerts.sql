-- uses: unalerted_job_failures
WITH alerts AS (
    SELECT run_id, job_id, instance, coalesce(product, 'Unknown') AS data_product,
           coalesce(nullif(run_name, ''), 'Job ' || job_id) AS job_name, error_message AS failure_reason,
           coalesce(run_url, '') AS run_url
    FROM unalerted_job_failures
)
SELECT *, CAST(json_object('dataProduct', data_product, 'jobName', job_name, 'jobId', job_id,
                           'failureReason', failure_reason, 'runUrl', run_url) AS VARCHAR) AS payload
FROM alerts
