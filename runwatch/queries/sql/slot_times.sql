-- Each token of each tracked schedule, its time since midnight if it is valid, and its window.
-- uses: registrations
WITH tokens AS (
    SELECT *, trim(unnest(string_split(schedule, ',')), ' ') AS slot,
           CAST(generate_subscripts(string_split(schedule, ','), 1) - 1 AS INTEGER) AS position
    FROM registrations
    WHERE tracked
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(slot, '[0-9]{1,2}(:[0-9]{1,2}){1,2}')
                   THEN CAST(string_split(slot || ':0', ':') AS INTEGER[]) END AS parts
    FROM tokens
)
SELECT platform, job_id, instance, subscription_id, resource_group, data_product, position, slot,
       CASE WHEN parts[1] < 24 AND parts[2] < 60 AND parts[3] < 60
            THEN to_seconds(parts[1] * 3600 + parts[2] * 60 + parts[3]) END AS time_of_day,
       to_minutes(CASE WHEN platform = 'flow' THEN 180 ELSE 30 END) AS stays_due
FROM numbers
