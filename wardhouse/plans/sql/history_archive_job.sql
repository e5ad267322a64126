-- uses: decoded_steps
WITH dated(table_name, row_day, job_id) AS (
    SELECT 'etl_log', logged_at::DATE, job_id FROM etl_log
    UNION ALL
    SELECT 'job_steps', run_day::DATE, job_id FROM decoded_steps
)
SELECT table_name, if(row_day < DATE '2024-06-17', 'archive', 'live') AS place, row_day,
       count(*) AS row_count, count(DISTINCT job_id) AS job_count
FROM dated GROUP BY table_name, row_day
