-- uses: archived_runs
SELECT * FROM archived_runs WHERE as_of_date >= DATE '2025-03-11'
