SELECT log_id, strftime(logged_at, '%A, %B %-d, %Y') AS etl_date,
       strftime(logged_at, '%H:%M') AS etl_time, etl_action, message
FROM etl_log
