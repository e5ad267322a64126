SELECT log_id, logged_at::DATE AS log_date, strftime(logged_at, '%H:%M') AS etl_time,
       dense_rank() OVER (ORDER BY started NULLS FIRST) AS group_no,
       count(*) OVER (PARTITION BY started) AS group_size,
       row_number() OVER (PARTITION BY started ORDER BY log_id) AS entry_no, etl_action, message
FROM (SELECT *, date_trunc('minute', logged_at) AS started FROM etl_log)
