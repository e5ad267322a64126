-- uses: job_history
SELECT row_number() OVER (
           ORDER BY lower(rtrim(job_name, ' ')), run_at DESC NULLS LAST, job_name,
                    step_name NULLS FIRST, duration_seconds NULLS FIRST, run_status)::INT AS row_no, *
FROM job_history
QUALIFY row_no <= 100000
