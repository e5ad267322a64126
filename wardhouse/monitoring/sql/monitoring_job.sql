-- uses: dim_clinics, dim_doctors, dim_patients, dim_procedures, dim_shifts
-- uses: fact_doctor_shifts, fact_visits
SELECT *, format('{:,}', row_count) AS row_count_text
FROM (VALUES (1, 'dim_dates', DATE '2031-01-01' - DATE '2000-01-01'),
             (2, 'dim_clinics', (SELECT count(*) FROM dim_clinics)),
             (3, 'dim_doctors', (SELECT count(*) FROM dim_doctors)),
             (4, 'dim_patients', (SELECT count(*) FROM dim_patients)),
             (5, 'dim_procedures', (SELECT count(*) FROM dim_procedures)),
             (6, 'dim_shifts', (SELECT count(*) FROM dim_shifts)),
             (7, 'fact_doctor_shifts', (SELECT count(*) FROM fact_doctor_shifts)),
             (8, 'fact_visits', (SELECT count(*) FROM fact_visits)),
             (9, 'etl_log', (SELECT count(*) FROM etl_log))) counts(sort_col, table_name, row_count)
