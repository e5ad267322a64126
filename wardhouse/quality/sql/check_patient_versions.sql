-- uses: dim_patients_legacy, latest_patients, latest_visits
SELECT * FROM (
    SELECT patient_id, count(*) AS version_count, count(*) FILTER (is_current = 1) AS current_count,
           (SELECT count(*) FROM dim_patients_legacy a JOIN dim_patients_legacy b USING (patient_id)
            WHERE a.patient_id = p.patient_id AND a.start_date < b.start_date
              AND coalesce(a.end_date > b.start_date, true)) AS overlap_count,
           count(*) FILTER (is_current = 1) = 0
               AND patient_id IN (SELECT patient_id FROM latest_patients) AS stranded,
           (SELECT count(*) FROM latest_visits v WHERE v.patient_id = p.patient_id) AS visit_count
    FROM dim_patients_legacy p GROUP BY patient_id)
WHERE stranded OR overlap_count > 0 OR current_count > 1
