-- uses: decoded_steps
SELECT job_id, step_name, job_name, count(*) AS run_count, count(*) FILTER (failed) AS failure_count,
       max(run_at) AS last_run_at,
       if(bool_or(failed AND run_at = newest), 'Failure', 'Success') AS last_status
FROM (SELECT *, run_status IS DISTINCT FROM 1 AS failed,
             max(run_at) OVER (PARTITION BY job_id, step_name) AS newest
      FROM (SELECT DISTINCT * FROM decoded_steps WHERE run_at IS NOT NULL))
JOIN etl_jobs USING (job_id)
GROUP BY job_id, step_name, job_name
