-- uses: waiting_slots
SELECT platform, job_id, instance, slot AS schedule, min(position) AS position, anchor
FROM waiting_slots
GROUP BY ALL
