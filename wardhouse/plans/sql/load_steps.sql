-- Every step of the ordinary and of the strict load.
-- uses: load_dates, dimension_rows, members_by_load, patient_versions
-- uses: shift_facts_by_load, visit_facts_by_load
WITH steps(step_no, table_name) AS (
    VALUES (1, 'dim_dates'), (2, 'dim_clinics'), (3, 'dim_doctors'), (4, 'dim_patients'),
           (5, 'dim_procedures'), (6, 'dim_shifts'), (7, 'fact_doctor_shifts'), (8, 'fact_visits')
), failures AS (
    SELECT extract_date AS load_date, true AS is_strict, table_name, -1 AS status
    FROM dimension_rows WHERE rejected
    UNION
    SELECT load_date, true, 'fact_visits', -1 FROM visit_facts_by_load WHERE is_strict AND NOT usable
), candidates(load_date, is_strict, table_name, size, total) AS (
    SELECT *, 'dim_dates', DATE '2031-01-01' - DATE '2000-01-01', NULL::DECIMAL(38, 4) FROM load_dates
    UNION ALL
    SELECT load_date, is_strict, table_name, count(*), NULL
    FROM members_by_load WHERE table_name <> 'dim_patients' GROUP BY 1, 2, 3
    UNION ALL
    SELECT load_date, is_strict, 'dim_patients', count(*), NULL
    FROM load_dates JOIN patient_versions USING (is_strict) WHERE start_date <= load_date GROUP BY 1, 2
    UNION ALL
    SELECT load_date, is_strict, 'fact_doctor_shifts', count(*), sum(hours_worked)::DECIMAL(38, 4)
    FROM shift_facts_by_load GROUP BY 1, 2
    UNION ALL
    SELECT load_date, is_strict, 'fact_visits', count(*), sum(charge)
    FROM visit_facts_by_load WHERE usable GROUP BY 1, 2
), run AS (
    SELECT load_date, is_strict, step_no, table_name, coalesce(failures.status, 1) AS status,
           max(load_date) FILTER (failures.status IS NULL)
               OVER (PARTITION BY is_strict, step_no ORDER BY load_date) AS stored_on
    FROM (SELECT * FROM load_dates, steps) LEFT JOIN failures USING (load_date, is_strict, table_name)
)
SELECT run.is_strict, run.load_date, step_no, run.table_name, coalesce(size, 0) AS row_count,
       CASE WHEN step_no > 6 THEN coalesce(total, 0) END AS measure_total, status
FROM run
LEFT JOIN candidates c
       ON c.load_date = stored_on AND c.is_strict = run.is_strict AND c.table_name = run.table_name
