-- The ids that each dimension holds after each load, and the hours of each shift pattern.
-- uses: load_dates, dimension_rows
SELECT load_date, is_strict, table_name, id, arg_max(hours, extract_date)::INT AS hours
FROM load_dates JOIN dimension_rows ON extract_date <= load_date
WHERE NOT if(is_strict, spoiled, rejected)
GROUP BY ALL
