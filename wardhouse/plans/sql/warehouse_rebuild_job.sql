-- uses: latest_visits, conform_clinics, conform_doctors, conform_patients, conform_procedures
SELECT visit_id, visit_ts::DATE::VARCHAR AS visit_date, clinic_name, procedure_name,
       p.full_name AS patient_full_name, d.full_name AS doctor_full_name,
       try_cast(v.charge AS DECIMAL(19, 4)) AS charge
FROM latest_visits v
JOIN conform_clinics c ON c.clinic_id = site_id // 100
JOIN conform_doctors d ON d.doctor_id = coalesce(v.doctor_id, -1)
JOIN conform_patients p USING (patient_id)
JOIN conform_procedures r USING (procedure_id)
WHERE c.extract_date = (SELECT max(extract_date) FROM clinics)
  AND d.extract_date = (SELECT max(extract_date) FROM doctors)
  AND p.extract_date = (SELECT max(extract_date) FROM patients)
  AND r.extract_date = (SELECT max(extract_date) FROM procedure_list)
  AND NOT (c.rejected OR d.rejected OR p.rejected OR r.rejected)
  AND year(visit_ts) BETWEEN 2000 AND 2030 AND abs(v.charge) < 1000000000000000
