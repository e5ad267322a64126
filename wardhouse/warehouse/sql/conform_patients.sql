SELECT patient_id, extract_date, substr(first_name || ' ' || last_name, 1, 100) AS full_name,
       city, state,
       CASE WHEN regexp_full_match(trim(p.zip_code, ' '), '[0-9]{1,9}')
            THEN try_cast(p.zip_code AS INT) END AS zip_code,
       (full_name IS NOT NULL AND length(city) <= 100 AND length(state) <= 100
        AND regexp_full_match(trim(p.zip_code, ' '), '[0-9]{1,9}')) IS NOT TRUE AS rejected
FROM patients p
