-- uses: latest_patients, latest_visits, patient_identity_clusters
WITH moved AS (
    SELECT person_id, charge,
           visit_ts IS NOT NULL AND site_id IS NOT NULL AND doctor_id IS NOT NULL
           AND procedure_id IS NOT NULL AND visit_id > min(visit_id)
               OVER (PARTITION BY visit_ts, site_id, person_id, doctor_id, procedure_id) AS dropped
    FROM latest_visits JOIN patient_identity_clusters USING (patient_id)
), people AS (
    SELECT person_id, max(patient_id) AS newest_id, count(*) AS record_count
    FROM patient_identity_clusters GROUP BY person_id
)
SELECT kept.patient_id, kept.first_name, kept.last_name, kept.email,
       newest.address, newest.city, newest.state, newest.zip_code, record_count,
       count(*) FILTER (NOT dropped) AS visit_count,
       coalesce(sum(charge) FILTER (NOT dropped), 0) AS charge_total,
       count(*) FILTER (dropped) AS dropped_visits
FROM people
JOIN latest_patients kept ON kept.patient_id = person_id
JOIN latest_patients newest ON newest.patient_id = newest_id
LEFT JOIN moved USING (person_id)
GROUP BY ALL
