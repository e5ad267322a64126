-- uses: decoded_steps
WITH bad(column_name, bad_value, job_id) AS (
    SELECT 'run_status', run_status, job_id FROM decoded_steps WHERE run_status NOT BETWEEN 0 AND 4
    UNION ALL SELECT 'run_date', run_date, job_id FROM decoded_steps WHERE run_day IS NULL
    UNION ALL SELECT 'run_time', run_time, job_id FROM decoded_steps WHERE run_second IS NULL
    UNION ALL
    SELECT 'run_duration', run_duration, job_id FROM decoded_steps WHERE duration_seconds IS NULL
)
SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT job_id) AS job_count
FROM bad WHERE bad_value IS NOT NULL
GROUP BY ALL
