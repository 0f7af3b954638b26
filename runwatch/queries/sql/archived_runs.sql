-- History with plain UTC times.
SELECT * REPLACE (
    timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
    timezone('UTC', created_at) AS created_at, timezone('UTC', modified_at) AS modified_at)
FROM run_history
