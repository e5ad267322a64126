-- The visit fact with the text of all its members.
-- uses: fact_visits, dim_clinics, dim_doctors, dim_patients, dim_procedures
SELECT visit_id, (DATE '1999-12-31' + date_key::INT)::VARCHAR AS visit_date, clinic_name,
       c.city AS clinic_city, c.state AS clinic_state, procedure_name, procedure_desc,
       p.full_name AS patient_full_name, p.city AS patient_city, p.state AS patient_state,
       d.full_name AS doctor_full_name, f.charge
FROM fact_visits f
JOIN dim_clinics c USING (clinic_id) JOIN dim_doctors d USING (doctor_id)
JOIN dim_procedures USING (procedure_id) JOIN dim_patients p USING (patient_id)
WHERE p.is_current = 1
