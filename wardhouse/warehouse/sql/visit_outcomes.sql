-- Each latest visit with the first condition of the fact that it fails.
-- uses: latest_visits, dim_clinics, dim_doctors, dim_patients, dim_procedures
SELECT visit_id, visit_ts, date_diff('day', DATE '1999-12-31', visit_ts::DATE) AS date_key,
       c.clinic_id, v.patient_id, p.start_date AS patient_start_date, d.doctor_id, v.procedure_id,
       v.charge,
       CASE WHEN (year(visit_ts) BETWEEN 2000 AND 2030) IS NOT TRUE THEN 'no_date'
            WHEN c.clinic_id IS NULL THEN 'no_clinic'
            WHEN p.patient_id IS NULL THEN 'no_patient'
            WHEN r.procedure_id IS NULL THEN 'no_procedure'
            WHEN d.doctor_id IS NULL THEN 'unknown_doctor'
            WHEN (abs(v.charge) < 1000000000000000) IS NOT TRUE THEN 'bad_charge'
            ELSE 'loaded' END AS outcome
FROM latest_visits v
LEFT JOIN dim_clinics c ON c.clinic_id = v.site_id // 100
LEFT JOIN (SELECT * FROM dim_patients WHERE is_current = 1) p ON p.patient_id = v.patient_id
LEFT JOIN dim_procedures r ON r.procedure_id = v.procedure_id
LEFT JOIN dim_doctors d ON d.doctor_id = coalesce(v.doctor_id, -1)
