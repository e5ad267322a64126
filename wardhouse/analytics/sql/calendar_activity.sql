-- uses: fact_visits, fact_doctor_shifts
WITH days AS (
    SELECT row_number() OVER (ORDER BY day) AS date_key, day::DATE AS full_date
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) calendar(day)
)
SELECT date_key, full_date, strftime(full_date, '%A, %m-%d-%Y') AS full_date_name,
       strftime(full_date, '%Y%m')::INT AS month_id, strftime(full_date, '%B - %Y') AS month_name,
       year(full_date)::INT AS year_id, strftime(full_date, '%Y') AS year_name,
       coalesce(visits, 0) AS visit_count, coalesce(charges, 0) AS charge_total,
       coalesce(shifts, 0) AS shift_count, coalesce(hours, 0) AS hours_worked
FROM days
LEFT JOIN (SELECT date_key, count(*) AS visits, sum(charge) AS charges
           FROM fact_visits GROUP BY date_key) USING (date_key)
LEFT JOIN (SELECT date_key, count(*) AS shifts, sum(hours_worked)::BIGINT AS hours
           FROM fact_doctor_shifts GROUP BY date_key) USING (date_key)
