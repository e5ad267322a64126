-- uses: clinic_visits
SELECT CASE grouping(clinic_id, year_id, month_id)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'clinic' ELSE 'all' END AS grain,
       clinic_id, year_id, month_id, count(*) AS visit_count,
       count(DISTINCT patient_id) AS patient_count, coalesce(sum(charge), 0) AS charge_total
FROM clinic_visits GROUP BY ROLLUP (clinic_id, year_id, month_id)
