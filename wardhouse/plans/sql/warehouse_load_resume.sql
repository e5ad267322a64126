-- uses: dim_patients, fact_visits
SELECT p.patient_id, start_date, end_date, is_current, count(visit_id) AS visit_count,
       coalesce(sum(charge), 0) AS charge_total
FROM dim_patients p
LEFT JOIN fact_visits f ON f.patient_id = p.patient_id AND patient_start_date = start_date
GROUP BY 1, 2, 3, 4
