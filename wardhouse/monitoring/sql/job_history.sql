-- uses: decoded_steps
SELECT job_name, step_name, run_at, duration_seconds,
       if(run_status = 1, 'Success', 'Failure') AS run_status
FROM decoded_steps JOIN etl_jobs USING (job_id)
