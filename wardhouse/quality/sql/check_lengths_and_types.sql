-- uses: source_cells
SELECT table_name, extract_date, row_id, column_name,
       CASE WHEN table_name = 'shifts'
                THEN if(regexp_full_match(value, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'),
                        NULL, 'not_time')
            WHEN table_name = 'patients' AND column_name = 'zip_code'
                THEN if(regexp_full_match(trim(value, ' '), '[0-9]{1,9}'), NULL, 'not_integer')
            WHEN length(value) > CASE WHEN column_name = 'zip_code' THEN 5
                                      WHEN column_name = 'procedure_desc' THEN 1000
                                      WHEN column_name = 'email' AND table_name = 'doctors' THEN 100
                                      WHEN column_name IN ('procedure_name', 'clinic_name', 'city',
                                                           'state') THEN 100 END
                THEN 'too_long'
       END AS problem,
       length(value)::INT AS value_length
FROM source_cells
WHERE value IS NOT NULL AND problem IS NOT NULL
