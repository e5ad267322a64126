-- Every patient in every extract that a load takes; a strict load refuses those with a bad row.
-- "compared" is null where the patient is missing. Rejected rows are left out.
-- uses: conform_patients
WITH loads AS (
    SELECT is_strict, extract_date
    FROM conform_patients, (VALUES (false), (true)) modes(is_strict)
    GROUP BY ALL HAVING NOT (is_strict AND bool_or(rejected))
)
SELECT is_strict, patient_id, extract_date, full_name, city, state, zip_code,
       CASE WHEN NOT rejected
            THEN [lower(rtrim(text, ' ')) FOR text IN [full_name, city, state, zip_code::VARCHAR]]
       END AS compared
FROM (SELECT * FROM loads, (SELECT DISTINCT patient_id FROM patients))
LEFT JOIN conform_patients USING (patient_id, extract_date)
WHERE rejected IS NOT TRUE
