-- The exact number of visits that name each patient, doctor, site and procedure.
-- uses: latest_visits
SELECT name AS column_name, value AS id_value, count(*) AS visit_count
FROM (UNPIVOT latest_visits ON patient_id, doctor_id, site_id, procedure_id)
GROUP BY ALL
