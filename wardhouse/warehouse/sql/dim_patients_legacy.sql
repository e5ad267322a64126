-- uses: patient_sightings
WITH opened AS (
    SELECT * FROM patient_sightings
    WHERE NOT is_strict AND compared IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, compared ORDER BY extract_date) = 1
)
SELECT v.patient_id, v.full_name, v.city, v.state, v.zip_code, v.extract_date AS start_date,
       max(later.extract_date) AS end_date, (end_date IS NULL)::INT AS is_current
FROM opened v
LEFT JOIN (SELECT * FROM patient_sightings WHERE NOT is_strict) later
       ON later.patient_id = v.patient_id AND later.extract_date > v.extract_date
      AND later.compared IS DISTINCT FROM v.compared
GROUP BY 1, 2, 3, 4, 5, 6
