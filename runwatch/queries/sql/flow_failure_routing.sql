-- uses: first_flow_failures
SELECT * FROM first_flow_failures WHERE run_id NOT IN (SELECT run_id FROM runs WHERE upper(status) = 'FAILURE')
