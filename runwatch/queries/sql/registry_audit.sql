-- uses: registrations
WITH checked AS (
    SELECT platform, instance, job_id,
           count(*) OVER (PARTITION BY platform, instance, job_id) > 1 AS repeated,
           count(DISTINCT instance) OVER (PARTITION BY job_id) > 1 AS shared_id,
           job_id LIKE ' %' OR job_id LIKE '% ' AS padded_id,
           schedule IS NULL AS no_schedule,
           NOT regexp_full_match(schedule || ',', '( *([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){1,2} *,)+') AS bad_slot,
           data_product IS NULL OR data_product NOT IN (SELECT data_product FROM product_config)
               AS unconfigured_product,
           estimated_duration IS NULL OR estimated_duration < 1 AS no_estimate
    FROM registrations
)
SELECT platform, instance, job_id, problem, count(*) AS registrations
FROM checked UNPIVOT (found FOR problem IN (
    repeated, shared_id, padded_id, no_schedule, bad_slot, unconfigured_product, no_estimate))
WHERE found
GROUP BY ALL
