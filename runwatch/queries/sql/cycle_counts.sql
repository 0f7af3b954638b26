-- uses: worklists, recovery_matches
SELECT name AS platform,
       (SELECT count(*) FROM worklists WHERE name IN (platform, 'all')) AS work_items,
       (SELECT count(*) FROM worklists WHERE name IN (platform, 'all') AND status = 'NOT STARTED') AS due_slots,
       (SELECT count(*) FROM worklists WHERE name IN (platform, 'all') AND status <> 'NOT STARTED') AS open_runs,
       (SELECT count(*) FROM recovery_matches WHERE name IN (platform, 'all')) AS failures_checked,
       (SELECT count(rerun_id) FROM recovery_matches WHERE name IN (platform, 'all')) AS recovered
FROM (VALUES ('flow'), ('job'), ('all')) AS platforms (name)
