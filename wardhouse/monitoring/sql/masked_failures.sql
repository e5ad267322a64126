-- uses: decoded_steps, log_outcomes
SELECT job_id, step_name, run_at, duration_seconds, count(*) AS error_count,
       first(log_id ORDER BY logged_at, log_id) AS first_log_id
FROM (SELECT DISTINCT * FROM decoded_steps WHERE run_status = 1) JOIN log_outcomes USING (job_id)
WHERE failed AND logged_at BETWEEN run_at AND run_at + to_seconds(duration_seconds)
GROUP BY ALL
