-- uses: log_outcomes
SELECT date_trunc('hour', logged_at) AS hour_start, etl_action, count(*) AS entry_count,
       count(*) FILTER (failed) AS error_count, max(logged_at) FILTER (failed) AS last_error_at
FROM log_outcomes GROUP BY 1, 2
