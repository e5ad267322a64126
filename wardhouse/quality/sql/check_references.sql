-- uses: latest_visits, latest_doctor_shifts, latest_doctors, latest_patients, latest_procedures
WITH worked AS (
    SELECT DISTINCT * FROM latest_doctor_shifts
), clinic_ids AS (
    SELECT clinic_id FROM clinics WHERE extract_date = (SELECT max(extract_date) FROM clinics)
), shift_ids AS (
    SELECT shift_id FROM shifts WHERE extract_date = (SELECT max(extract_date) FROM shifts)
), failing(table_name, column_name, missing_value, id) AS (
    SELECT 'visits', 'patient_id', patient_id, visit_id
    FROM latest_visits ANTI JOIN latest_patients USING (patient_id)
    UNION ALL SELECT 'visits', 'doctor_id', doctor_id, visit_id
    FROM latest_visits ANTI JOIN latest_doctors USING (doctor_id)
    UNION ALL SELECT 'visits', 'procedure_id', procedure_id, visit_id
    FROM latest_visits ANTI JOIN latest_procedures USING (procedure_id)
    UNION ALL SELECT 'visits', 'site_id', site_id, visit_id
    FROM latest_visits ANTI JOIN clinic_ids ON clinic_id = site_id // 100
    UNION ALL SELECT 'visits', 'visit_ts', strftime(visit_ts, '%Y%m%d')::BIGINT, visit_id
    FROM latest_visits WHERE year(visit_ts) NOT BETWEEN 2000 AND 2030
    UNION ALL SELECT 'doctor_shifts', 'clinic_id', clinic_id, doctor_shift_id
    FROM worked ANTI JOIN clinic_ids USING (clinic_id)
    UNION ALL SELECT 'doctor_shifts', 'shift_id', shift_id, doctor_shift_id
    FROM worked ANTI JOIN shift_ids USING (shift_id)
    UNION ALL SELECT 'doctor_shifts', 'doctor_id', doctor_id, doctor_shift_id
    FROM worked ANTI JOIN latest_doctors USING (doctor_id)
    UNION ALL
    SELECT 'doctor_shifts', 'shift_date', strftime(shift_date, '%Y%m%d')::BIGINT, doctor_shift_id
    FROM worked WHERE year(shift_date) NOT BETWEEN 2000 AND 2030 OR shift_date <> shift_date::DATE
)
SELECT table_name, column_name, missing_value, count(*) AS row_count, min(id) AS first_id
FROM failing WHERE missing_value IS NOT NULL
GROUP BY ALL
