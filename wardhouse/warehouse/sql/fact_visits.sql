-- uses: visit_outcomes
SELECT visit_id, date_key, clinic_id, patient_id, patient_start_date, doctor_id, procedure_id,
       try_cast(charge AS DECIMAL(19, 4)) AS charge
FROM visit_outcomes WHERE outcome = 'loaded'
