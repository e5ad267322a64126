-- The visits that the models learn from and are scored on.
-- uses: latest_visits
SELECT * REPLACE (charge::DOUBLE AS charge), extract_date - visit_ts::DATE AS days_ago,
       site_id // 100 AS clinic_id, visit_ts::DATE AS visit_date
FROM latest_visits WHERE year(visit_ts) >= 2000 AND days_ago > 0
