-- uses: log_view
SELECT log_view.* FROM log_view JOIN etl_log USING (log_id)
WHERE logged_at::DATE = (SELECT max(logged_at)::DATE FROM etl_log)
  AND lower(rtrim(etl_log.etl_action, ' ')) = 'fill_dim_dates'
