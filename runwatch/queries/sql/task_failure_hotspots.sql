-- uses: feed_snapshot, job_tasks
SELECT instance, job_id, task_key, count(DISTINCT run_id) AS run_count,
       count(DISTINCT run_id) FILTER (failed) AS failed_runs, failed_runs / run_count AS failure_rate
FROM feed_snapshot JOIN job_tasks USING (poll_id, position)
WHERE platform = 'job'
GROUP BY instance, job_id, task_key
HAVING failed_runs > 0
