-- uses: latest_visits
WITH seen AS (
    SELECT patient_id, visit_ts, min(visit_ts) OVER (PARTITION BY patient_id) AS first_ts,
           strftime(first_ts, '%Y%m')::INT AS cohort_month
    FROM latest_visits WHERE patient_id IS NOT NULL AND year(visit_ts) BETWEEN 2000 AND 2030
), cohorts AS (
    SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM seen GROUP BY ALL
)
SELECT cohort_month, date_diff('month', first_ts, visit_ts)::INT AS months_later,
       count(DISTINCT patient_id) AS active_patients, cohort_size,
       active_patients / cohort_size AS retention
FROM seen JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, cohort_size
