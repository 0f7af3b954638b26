-- uses: live_runs
SELECT * FROM live_runs
WHERE as_of_date = DATE '2025-03-18' OR (as_of_date = DATE '2025-03-17' AND hour(start_time) >= 18)
