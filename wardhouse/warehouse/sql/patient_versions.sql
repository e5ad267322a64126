-- The patient dimension as the ordinary and the strict load leave it.
-- uses: patient_sightings
WITH turns AS (
    SELECT * FROM patient_sightings
    QUALIFY compared IS DISTINCT FROM
            lag(compared) OVER (PARTITION BY is_strict, patient_id ORDER BY extract_date)
)
SELECT is_strict, patient_id, full_name, city, state, zip_code, extract_date AS start_date,
       lead(extract_date) OVER (PARTITION BY is_strict, patient_id ORDER BY extract_date) AS end_date,
       (end_date IS NULL)::INT AS is_current
FROM turns
QUALIFY compared IS NOT NULL
