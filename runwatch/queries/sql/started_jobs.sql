-- uses: live_runs
SELECT DISTINCT job_id FROM live_runs
WHERE job_id IS NOT NULL
  AND (as_of_date = DATE '2025-03-18'
       OR (as_of_date = DATE '2025-03-17' AND CAST(start_time AS TIME) >= TIME '18:30:00'))
