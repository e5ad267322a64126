-- Each doctor is followed from their insert through every later extract.
-- uses: conform_doctors
WITH RECURSIVE loads AS (
    SELECT extract_date AS day, lead(extract_date) OVER (ORDER BY extract_date) AS next_day
    FROM (SELECT DISTINCT extract_date FROM doctors)
), sent AS (
    SELECT doctor_id, extract_date, rejected, full_name, [email, city, state, zip_code] AS texts
    FROM conform_doctors
), stored AS (
    SELECT doctor_id, min(extract_date) AS inserted_on, min(extract_date) AS day,
           arg_min(full_name, extract_date) AS full_name, arg_min(texts, extract_date) AS texts
    FROM sent WHERE NOT rejected GROUP BY doctor_id
    UNION ALL
    SELECT t.doctor_id, inserted_on, next_day,
           t.full_name || if(s.doctor_id IS NULL AND NOT contains(lower(t.full_name), '(deleted)'),
                             ' (Deleted)', ''),
           if(NOT rejected AND [lower(rtrim(text, ' ')) FOR text IN s.texts]
                            <> [lower(rtrim(text, ' ')) FOR text IN t.texts], s.texts, t.texts)
    FROM stored t JOIN loads USING (day)
    LEFT JOIN sent s ON s.doctor_id = t.doctor_id AND s.extract_date = next_day
    WHERE next_day IS NOT NULL
)
SELECT row_number() OVER (ORDER BY inserted_on, doctor_id) AS doctor_key, doctor_id, full_name,
       texts[1] AS email, texts[2] AS city, texts[3] AS state, texts[4] AS zip_code
FROM stored WHERE day = (SELECT max(day) FROM loads)
