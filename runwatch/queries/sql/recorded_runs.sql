-- Live and archived rows together.
-- uses: live_runs, archived_runs
SELECT * FROM live_runs UNION ALL BY NAME SELECT * FROM archived_runs
