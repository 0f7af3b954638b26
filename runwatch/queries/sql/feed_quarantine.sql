-- uses: flow_records, job_records
SELECT platform, poll_id, position, instance, observed_at,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN job_id IS NULL THEN 'no_job_id'
            ELSE 'no_run_id' END AS reason
FROM (SELECT 'flow' AS platform, 0 AS position, * FROM flow_records
      UNION ALL BY NAME SELECT 'job' AS platform, * FROM job_records)
WHERE job_id IS NULL OR run_id IS NULL
