-- Each clinic is followed from its insert through every later extract.
-- uses: conform_clinics
WITH RECURSIVE loads AS (
    SELECT extract_date AS day, lead(extract_date) OVER (ORDER BY extract_date) AS next_day
    FROM (SELECT DISTINCT extract_date FROM clinics)
), sent AS (
    SELECT clinic_id, extract_date, rejected, [clinic_name, city, state, zip_code] AS texts
    FROM conform_clinics
), stored AS (
    SELECT clinic_id, min(extract_date) AS inserted_on, min(extract_date) AS day,
           arg_min(texts, extract_date) AS texts
    FROM sent WHERE NOT rejected GROUP BY clinic_id
    UNION ALL
    SELECT t.clinic_id, inserted_on, next_day,
           CASE WHEN s.clinic_id IS NULL AND NOT contains(lower(t.texts[1]), '(deleted)')
                    THEN [t.texts[1] || ' (Deleted)'] || t.texts[2:]
                WHEN NOT rejected AND [lower(rtrim(text, ' ')) FOR text IN s.texts]
                                   <> [lower(rtrim(text, ' ')) FOR text IN t.texts] THEN s.texts
                ELSE t.texts END
    FROM stored t JOIN loads USING (day)
    LEFT JOIN sent s ON s.clinic_id = t.clinic_id AND s.extract_date = next_day
    WHERE next_day IS NOT NULL
)
SELECT row_number() OVER (ORDER BY inserted_on, clinic_id) AS clinic_key, clinic_id,
       texts[1] AS clinic_name, texts[2] AS city, texts[3] AS state, texts[4] AS zip_code
FROM stored WHERE day = (SELECT max(day) FROM loads)
