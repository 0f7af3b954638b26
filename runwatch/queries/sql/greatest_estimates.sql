-- The greatest estimate that each platform's registry has for a job, and the minutes that it allows.
-- uses: time_limits
SELECT * FROM time_limits
QUALIFY row_number() OVER (PARTITION BY platform, instance, job_id ORDER BY estimated_duration DESC NULLS LAST) = 1
