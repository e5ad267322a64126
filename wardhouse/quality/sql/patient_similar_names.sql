-- uses: normalised_patients, patient_near_duplicates
WITH named AS (
    SELECT patient_id, zip_code, first_name || ' ' || last_name AS text,
           {'name': text, 'patients': count(*) OVER (PARTITION BY zip_code, text)} AS counted
    FROM normalised_patients
), pairs AS (
    SELECT a.zip_code, least(a.counted, b.counted) AS one, greatest(a.counted, b.counted) AS other
    FROM patient_near_duplicates JOIN named a USING (patient_id)
    JOIN named b ON b.patient_id = other_patient_id
)
SELECT zip_code, one.name AS name, other.name AS other_name, one.patients AS patient_count,
       other.patients AS other_patient_count, count(*) AS pair_count
FROM pairs GROUP BY ALL
