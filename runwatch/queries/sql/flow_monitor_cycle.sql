-- uses: merged_runs
SELECT * EXCLUDE (job) FROM merged_runs WHERE job = 'flow cycle'
