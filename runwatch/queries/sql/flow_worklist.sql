-- uses: worklists
SELECT * EXCLUDE (platform) FROM worklists WHERE platform = 'flow'
