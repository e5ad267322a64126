-- DuckDB's own edit distance counts bytes, so the single edit is spelled out in characters.
-- uses: normalised_patients
WITH named AS (
    SELECT *, first_name || ' ' || last_name AS name FROM normalised_patients
)
SELECT a.patient_id, b.patient_id AS other_patient_id, (a.name <> b.name)::INT AS distance,
       coalesce(a.address = b.address, false) AS same_address
FROM named a JOIN named b ON a.zip_code = b.zip_code AND a.patient_id < b.patient_id
WHERE abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([substr(a.name, 1, n) = substr(b.name, 1, n)
                    AND (substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
                         OR substr(a.name, n + 1) = substr(b.name, n + 2))
                    FOR n IN range(length(a.name) + 1)])
