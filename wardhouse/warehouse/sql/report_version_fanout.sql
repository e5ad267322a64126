-- uses: fact_visits, dim_patients
SELECT clinic_id, strftime(DATE '1999-12-31' + date_key::INT, '%Y%m')::INT AS month_id,
       count(*) FILTER (is_current = 1) AS visit_count,
       sum(charge) FILTER (is_current = 1) AS charge_total,
       count(*) AS legacy_row_count, sum(charge) AS legacy_charge_total,
       count(DISTINCT visit_id) FILTER (is_current = 0) AS repeated_visits
FROM fact_visits JOIN dim_patients USING (patient_id)
GROUP BY 1, 2
