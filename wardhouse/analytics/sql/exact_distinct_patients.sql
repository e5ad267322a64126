-- The figures that the patient sketches estimate.
-- uses: latest_visits
SELECT ['clinic_month', 'clinic', 'month', 'all'][grouping(clinic_id, month_id) + 1] AS grain,
       clinic_id, month_id, count(*) AS visit_count, count(DISTINCT patient_id) AS patient_count
FROM (SELECT site_id // 100 AS clinic_id, strftime(visit_ts, '%Y%m')::INT AS month_id, patient_id
      FROM latest_visits)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY CUBE (clinic_id, month_id) HAVING count(*) > 0
