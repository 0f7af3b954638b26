-- uses: logged_failures, recovery_matches
SELECT * FROM logged_failures ANTI JOIN (SELECT run_id FROM recovery_matches WHERE rerun_id IS NOT NULL) USING (run_id)
