WITH loads AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_day
    FROM (SELECT DISTINCT extract_date FROM patients)
), sent AS (
    SELECT patient_id, extract_date, next_day,
           [lower(rtrim(text, ' '))
            FOR text IN [first_name, last_name, email, address, city, state, zip_code]] AS texts
    FROM patients JOIN loads USING (extract_date)
), compared AS (
    SELECT patient_id, extract_date, earlier, later,
           CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           [n FOR n IN range(1, 8)
            IF earlier IS NOT NULL AND later IS NOT NULL
               AND earlier[n] IS DISTINCT FROM later[n]] AS places
    FROM (SELECT patient_id, next_day AS extract_date, texts AS earlier
          FROM sent WHERE next_day IS NOT NULL)
    FULL JOIN (SELECT patient_id, extract_date, texts AS later FROM sent)
         USING (patient_id, extract_date)
    WHERE earlier IS DISTINCT FROM later
)
SELECT patient_id, extract_date, change,
       list_select(['first_name', 'last_name', 'email', 'address', 'city', 'state', 'zip_code'],
                   places) AS changed_columns,
       change = 'update'
           AND len([n FOR n IN places IF earlier[n] IS NOT NULL AND later[n] IS NOT NULL]) = 0
           AS null_only
FROM compared
