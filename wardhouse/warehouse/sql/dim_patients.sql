-- uses: patient_versions
SELECT row_number() OVER (ORDER BY start_date, patient_id) AS patient_key, * EXCLUDE (is_strict)
FROM patient_versions WHERE NOT is_strict
