-- The timed log entries, with one spelling for each action and whether they report an error.
SELECT log_id, logged_at, job_id, lower(rtrim(etl_action, ' ')) AS etl_action,
       (right(lower(rtrim(message, ' ')), 7) IN (' synced', ' filled')) IS NOT TRUE AS failed
FROM etl_log WHERE logged_at IS NOT NULL
