-- uses: decoded_steps
WITH runs AS (
    SELECT DISTINCT job_id, step_name, run_at, duration_seconds FROM decoded_steps
    WHERE run_status = 1 AND run_at IS NOT NULL AND duration_seconds IS NOT NULL
)
SELECT run.*, count(*) AS baseline_runs, median(earlier.duration_seconds) AS usual_seconds
FROM runs run
JOIN runs earlier
  ON earlier.job_id = run.job_id AND earlier.step_name IS NOT DISTINCT FROM run.step_name
 AND earlier.run_at >= run.run_at - INTERVAL 28 DAYS AND earlier.run_at < run.run_at
GROUP BY 1, 2, 3, 4
HAVING baseline_runs >= 5 AND run.duration_seconds > 3 * usual_seconds
