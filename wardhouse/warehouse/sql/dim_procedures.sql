-- Each procedure is followed from its insert through every later extract.
-- uses: conform_procedures
WITH RECURSIVE loads AS (
    SELECT extract_date AS day, lead(extract_date) OVER (ORDER BY extract_date) AS next_day
    FROM (SELECT DISTINCT extract_date FROM procedure_list)
), sent AS (
    SELECT procedure_id, extract_date, rejected,
           [procedure_name, procedure_desc, charge::VARCHAR] AS texts
    FROM conform_procedures
), stored AS (
    SELECT procedure_id, min(extract_date) AS inserted_on, min(extract_date) AS day,
           arg_min(texts, extract_date) AS texts
    FROM sent WHERE NOT rejected GROUP BY procedure_id
    UNION ALL
    SELECT t.procedure_id, inserted_on, next_day,
           CASE WHEN s.procedure_id IS NULL AND NOT contains(lower(t.texts[1]), '(deleted)')
                    THEN [t.texts[1] || ' (Deleted)'] || t.texts[2:]
                WHEN NOT rejected AND [lower(rtrim(text, ' ')) FOR text IN s.texts]
                                   <> [lower(rtrim(text, ' ')) FOR text IN t.texts] THEN s.texts
                ELSE t.texts END
    FROM stored t JOIN loads USING (day)
    LEFT JOIN sent s ON s.procedure_id = t.procedure_id AND s.extract_date = next_day
    WHERE next_day IS NOT NULL
)
SELECT row_number() OVER (ORDER BY inserted_on, procedure_id) AS procedure_key, procedure_id,
       texts[1] AS procedure_name, texts[2] AS procedure_desc, texts[3]::DECIMAL(19, 4) AS charge
FROM stored WHERE day = (SELECT max(day) FROM loads)
