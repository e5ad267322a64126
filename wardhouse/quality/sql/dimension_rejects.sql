-- Each row lists its values with their limits. Nulls are named first, then lengths, then types.
-- uses: conform_clinics, conform_doctors, conform_patients, conform_procedures, conform_shifts
WITH refused(table_name, extract_date, id, names, texts, limits, otherwise) AS (
    SELECT 'dim_clinics', extract_date, clinic_id, ['clinic_name', 'city', 'state', 'zip_code'],
           [clinic_name, city, state, zip_code], [100, 100, 100, 5], NULL
    FROM conform_clinics WHERE rejected
    UNION ALL
    SELECT 'dim_doctors', extract_date, doctor_id, ['full_name', 'email', 'city', 'state', 'zip_code'],
           [full_name, email, city, state, zip_code], [200, 100, 100, 100, 5], NULL
    FROM conform_doctors WHERE rejected
    UNION ALL
    SELECT 'dim_patients', extract_date, patient_id,
           ['first_name', 'last_name', 'city', 'state', 'zip_code'],
           [first_name, last_name, p.city, p.state, p.zip_code], [NULL, NULL, 100, 100],
           'zip_code: not_integer'
    FROM patients p JOIN conform_patients USING (patient_id, extract_date) WHERE rejected
    UNION ALL
    SELECT 'dim_procedures', extract_date, procedure_id, ['procedure_name', 'procedure_desc', 'charge'],
           [procedure_name, procedure_desc, charge::VARCHAR], [100, 1000], NULL
    FROM conform_procedures WHERE rejected
    UNION ALL
    SELECT 'dim_shifts', extract_date, shift_id, ['shift_start', 'shift_end'],
           [shift_start, shift_end], [],
           if(regexp_full_match(shift_start, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'),
              'shift_end', 'shift_start') || ': not_time'
    FROM conform_shifts WHERE rejected
)
SELECT table_name, extract_date,
       coalesce([names[n] FOR n IN range(1, 6) IF texts[n] IS NULL][1] || ': missing',
                [names[n] FOR n IN range(1, 6) IF length(texts[n]) > limits[n]][1] || ': too_long',
                otherwise) AS reject_reason,
       count(*) AS row_count, min(id) AS first_id
FROM refused GROUP BY 1, 2, 3
