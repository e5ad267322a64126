SELECT patient_id, min(extract_date) AS first_extract_date,
       row_number() OVER (ORDER BY min(extract_date), patient_id) AS durable_key
FROM patients GROUP BY patient_id
