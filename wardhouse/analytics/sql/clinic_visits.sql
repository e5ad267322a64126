-- The latest visits that have a site and a calendar day.
-- uses: latest_visits
SELECT *, site_id // 100 AS clinic_id, visit_ts::DATE AS visit_date, year(visit_ts)::INT AS year_id,
       strftime(visit_ts, '%Y%m')::INT AS month_id
FROM latest_visits WHERE site_id IS NOT NULL AND year(visit_ts) BETWEEN 2000 AND 2030
