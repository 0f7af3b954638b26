-- uses: requests, register_jobs, register_products
SELECT request_id, kind, requested_at, payload,
       CASE WHEN kind IS NULL OR kind NOT IN ('flow', 'job', 'product') THEN 'unknown_kind'
            WHEN body IS NULL THEN 'bad_json'
            WHEN kind = 'product' AND texts['data_product'] IS NOT NULL THEN 'name_taken'
            ELSE 'missing_id' END AS reason
FROM requests ANTI JOIN register_jobs USING (request_id) ANTI JOIN register_products USING (request_id)
