-- uses: job_history
SELECT run_at, count(*) AS step_count,
       list(struct_pack(job_name, step_name, duration_seconds)
            ORDER BY job_name, step_name NULLS FIRST, duration_seconds NULLS FIRST) AS step_list
FROM job_history WHERE run_status = 'Failure'
GROUP BY run_at
