-- uses: latest_visits, dim_patients
SELECT visit_id, v.patient_id, visit_ts,
       CASE WHEN start_date <= visit_ts::DATE THEN 'valid'
            WHEN start_date IS NOT NULL THEN 'before_history' ELSE 'none' END AS match_kind,
       start_date AS version_start_date, full_name, city, state, zip_code
FROM latest_visits v
LEFT JOIN (SELECT *, min(start_date) OVER (PARTITION BY patient_id) AS first_start
           FROM dim_patients) p
       ON p.patient_id = v.patient_id
      AND (start_date <= visit_ts::DATE AND coalesce(end_date > visit_ts::DATE, true)
           OR start_date = first_start AND visit_ts::DATE < first_start)
