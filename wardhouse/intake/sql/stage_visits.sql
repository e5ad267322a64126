-- uses: named_files, read_drop_files
WITH trimmed AS (
    SELECT l.file_path, line_no, l.site, file_day,
           nullif(trim(time_text, ' '), '') AS clock,
           nullif(trim(patient_text, ' '), '') AS patient,
           nullif(trim(doctor_text, ' '), '') AS doctor,
           nullif(trim(procedure_text, ' '), '') AS done,
           nullif(trim(charge_text, ' '), '') AS amount
    FROM read_drop_files l JOIN named_files USING (file_path)
    WHERE l.feed = 'visits' AND NOT malformed AND file_day IS NOT NULL
      AND coalesce(length(l.site), 0) <= 20
)
SELECT file_path, line_no, site, file_day AS visit_date,
       try_cast(clock AS TIME)::VARCHAR AS visit_time,
       try_cast(patient AS BIGINT) AS patient_id, try_cast(doctor AS BIGINT) AS doctor_id,
       try_cast(done AS BIGINT) AS procedure_id, try_cast(amount AS DECIMAL(18, 2)) AS charge
FROM trimmed
WHERE (regexp_full_match(clock, '([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2}')
       AND regexp_full_match(patient, '[0-9]{1,18}')
       AND regexp_full_match(doctor, '[0-9]{1,18}')
       AND regexp_full_match(done, '[0-9]{1,18}')
       AND regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?')) IS NOT FALSE
