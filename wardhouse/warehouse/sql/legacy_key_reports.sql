-- uses: fact_visits, fact_doctor_shifts, dim_clinics, dim_doctors, dim_patients, dim_procedures
-- uses: dim_shifts
WITH joined AS (
    SELECT 'doctor_shifts' AS report, doctor_shift_id AS row_id, date_key, clinic_id, f.doctor_id,
           d.doctor_id AS credited_doctor_id, d.full_name AS credited_doctor_name, f.shift_id,
           shown.shift_id AS credited_shift_id, hours_worked::DECIMAL(19, 4) AS measure
    FROM fact_doctor_shifts f
    JOIN dim_shifts s ON s.shift_id = f.shift_id
    LEFT JOIN dim_shifts shown ON shown.shift_id = s.shift_key
    LEFT JOIN dim_doctors d ON d.doctor_key = f.doctor_id
    UNION ALL BY NAME
    SELECT 'patient_visits' AS report, visit_id AS row_id, date_key, clinic_id, f.doctor_id,
           d.doctor_id AS credited_doctor_id, d.full_name AS credited_doctor_name, procedure_name,
           p.full_name AS patient_full_name, p.start_date AS patient_start_date, f.charge AS measure
    FROM (SELECT *, if(doctor_id = -1, (SELECT doctor_key FROM dim_doctors WHERE doctor_id = -1),
                       doctor_id) AS stored_id
          FROM fact_visits) f
    JOIN dim_patients p USING (patient_id) JOIN dim_procedures USING (procedure_id)
    LEFT JOIN dim_doctors d ON d.doctor_id = stored_id
)
SELECT report, row_id, (DATE '1999-12-31' + date_key::INT)::VARCHAR AS report_date, clinic_name,
       doctor_id, full_name AS doctor_full_name, credited_doctor_id, credited_doctor_name, shift_id,
       credited_shift_id, procedure_name, patient_full_name, patient_start_date, measure,
       CASE WHEN credited_doctor_id IS NULL THEN 'dropped'
            WHEN report = 'doctor_shifts' AND credited_shift_id IS NULL THEN 'dropped'
            WHEN credited_doctor_id <> doctor_id AND credited_shift_id <> shift_id
                THEN 'wrong_doctor_and_shift'
            WHEN credited_doctor_id <> doctor_id THEN 'wrong_doctor'
            WHEN credited_shift_id <> shift_id THEN 'wrong_shift'
            ELSE 'right' END AS verdict
FROM joined JOIN dim_clinics USING (clinic_id) JOIN dim_doctors USING (doctor_id)
