-- uses: stage_visits, latest_doctors, latest_patients, latest_procedures
SELECT file_path, line_no, site_id, visit_date + coalesce(visit_time, '00:00:00')::TIME AS visit_ts,
       patient_id, doctor_id, procedure_id, charge,
       CASE WHEN site_id IS NULL THEN 'unknown_site'
            WHEN (doctor_id IN (SELECT doctor_id FROM latest_doctors)) IS NOT TRUE
                THEN 'unknown_doctor'
            WHEN (patient_id IN (SELECT patient_id FROM latest_patients)) IS NOT TRUE
                THEN 'unknown_patient'
            WHEN (procedure_id IN (SELECT procedure_id FROM latest_procedures)) IS NOT TRUE
                THEN 'unknown_procedure'
            ELSE 'resolved' END AS outcome
FROM stage_visits LEFT JOIN sites ON lower(rtrim(site, ' ')) = lower(rtrim(city, ' '))
