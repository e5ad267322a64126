-- uses: normalised_patients
WITH RECURSIVE links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM normalised_patients a JOIN normalised_patients b USING (first_name, email)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM normalised_patients a
    JOIN normalised_patients b USING (first_name, last_name, address, zip_code)
), reached(patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM normalised_patients
    UNION
    SELECT patient_id, other FROM reached JOIN links ON one = other_id
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS record_count
FROM (SELECT patient_id, min(other_id) AS person_id FROM reached GROUP BY patient_id)
