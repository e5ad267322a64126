-- uses: latest_patients
SELECT patient_id,
       nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'address', 'zip_code']), ' ')), ''),
       nullif(regexp_replace(lower(trim(email, ' ')), ' \(error\)$', ''), '') AS email
FROM latest_patients
