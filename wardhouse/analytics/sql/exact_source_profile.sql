-- The figures that the source profile estimates.
WITH cells AS (
    FROM (SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, extract_date))))
    UNION ALL
    FROM (SELECT 'visits' AS table_name, COLUMNS(*)::VARCHAR FROM visits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, extract_date))))
    UNION ALL
    FROM (SELECT 'doctor_shifts' AS table_name, COLUMNS(*)::VARCHAR FROM doctor_shifts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, extract_date))))
)
SELECT table_name, extract_date::DATE AS extract_date, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM cells GROUP BY 1, 2, 3
