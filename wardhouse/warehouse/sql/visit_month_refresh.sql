WITH later AS (
    SELECT extract_date, coalesce(strftime(visit_ts, '%Y%m')::INT, 0) AS month_id, visit_id,
           [visit_ts::VARCHAR, site_id::VARCHAR, patient_id::VARCHAR, doctor_id::VARCHAR,
            procedure_id::VARCHAR, charge::VARCHAR] AS texts
    FROM visits
), earlier AS (
    SELECT v.* REPLACE ((SELECT min(extract_date) FROM visits WHERE extract_date > v.extract_date)
                        AS extract_date)
    FROM later v
)
SELECT extract_date, month_id,
       count(*) FILTER (earlier.texts IS NULL) AS inserted,
       count(*) FILTER (earlier.texts IS NOT NULL AND later.texts IS NOT NULL
                        AND earlier.texts IS DISTINCT FROM later.texts) AS updated,
       count(*) FILTER (later.texts IS NULL) AS deleted,
       count(later.texts) AS row_count, inserted + updated + deleted > 0 AS rewritten
FROM earlier FULL JOIN later USING (extract_date, month_id, visit_id)
WHERE extract_date IS NOT NULL
GROUP BY extract_date, month_id
