-- uses: latest_doctors, latest_doctor_shifts, latest_patients, latest_visits
WITH keyed(table_name, id, parts) AS (
    SELECT 'doctors', doctor_id, [doctor_id::VARCHAR] FROM latest_doctors
    UNION ALL
    SELECT 'doctor_shifts', doctor_shift_id, [doctor_shift_id::VARCHAR] FROM latest_doctor_shifts
    UNION ALL SELECT 'patients', patient_id, [first_name, last_name, email] FROM latest_patients
    UNION ALL
    SELECT 'visits', visit_id, [visit_ts::VARCHAR, site_id::VARCHAR, patient_id::VARCHAR,
                                doctor_id::VARCHAR, procedure_id::VARCHAR]
    FROM latest_visits
    UNION ALL SELECT 'sites', site_id, [city] FROM sites
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM keyed WHERE list_count(parts) = len(parts)
GROUP BY table_name, [lower(rtrim(part, ' ')) FOR part IN parts]
HAVING count(*) > 1
