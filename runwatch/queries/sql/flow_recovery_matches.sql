-- uses: recovery_matches
SELECT * EXCLUDE (platform) FROM recovery_matches WHERE platform = 'flow'
