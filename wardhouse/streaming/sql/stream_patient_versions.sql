-- uses: dim_patients
SELECT * EXCLUDE (patient_key) FROM dim_patients
