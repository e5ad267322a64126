-- uses: fact_visits, fact_doctor_shifts, dim_doctors
WITH billed AS (
    SELECT doctor_id, strftime(DATE '1999-12-31' + date_key::INT, '%Y%m')::INT AS month_id,
           count(*) AS visits, sum(charge) AS charges
    FROM fact_visits GROUP BY 1, 2
), worked AS (
    SELECT doctor_id, strftime(DATE '1999-12-31' + date_key::INT, '%Y%m')::INT AS month_id,
           count(*) AS shifts, sum(hours_worked)::BIGINT AS hours
    FROM fact_doctor_shifts GROUP BY 1, 2
)
SELECT doctor_id, month_id, full_name AS doctor_full_name, coalesce(visits, 0) AS visit_count,
       coalesce(charges, 0) AS charge_total, coalesce(shifts, 0) AS shift_count,
       coalesce(hours, 0) AS hours_worked, charge_total::DOUBLE / hours AS charge_per_hour
FROM billed FULL JOIN worked USING (doctor_id, month_id) JOIN dim_doctors USING (doctor_id)
