WITH listed AS (
    SELECT upper(status) AS name, min(status_desc) AS status_desc FROM status_dim WHERE status IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT upper(status) AS name, count(*) AS run_count FROM runs GROUP BY ALL
)
SELECT name AS status, status_desc, listed.name IS NOT NULL AS in_dimension, coalesce(run_count, 0) AS run_count
FROM listed FULL JOIN stored USING (name)
