SELECT log_id, logged_at, etl_action, message FROM etl_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM etl_log)
           + row_number() OVER (ORDER BY landed_at, file_path),
       landed_at, 'receive_file', substr(file_path, 1, 2000)
FROM drop_files
