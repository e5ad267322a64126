-- uses: job_history
SELECT run_at, count(*) AS step_count, count(*) FILTER (run_status = 'Success') AS success_count,
       bool_and(run_status = 'Success') AS all_succeeded
FROM job_history GROUP BY run_at
