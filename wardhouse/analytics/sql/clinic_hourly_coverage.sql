-- uses: latest_visits, duties
SELECT clinic_id, hour_start, count(DISTINCT doctor_id) AS doctors_on_duty,
       count(visit_id) AS visit_count
FROM (SELECT clinic_id, doctor_id,
             unnest(range(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR)) AS hour_start
      FROM duties
      UNION ALL BY NAME
      SELECT site_id // 100 AS clinic_id, visit_id, date_trunc('hour', visit_ts) AS hour_start
      FROM latest_visits WHERE visit_ts IS NOT NULL AND site_id IS NOT NULL)
GROUP BY ALL
