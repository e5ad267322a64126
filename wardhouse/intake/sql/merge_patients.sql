-- uses: sent_patients, stored_patients
WITH decided AS (
    SELECT t.patient_id, max(sent_no) AS last_sent,
           CASE WHEN count(DISTINCT s.place) > 1 THEN 'conflict'
                WHEN bool_or(s.place IS NOT NULL AND s.place IS DISTINCT FROM t.place) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM stored_patients t LEFT JOIN sent_patients s ON s.who = t.who
    GROUP BY t.patient_id
)
SELECT patient_id, t.first_name, t.last_name, t.email,
       if(action = 'updated', s.address, t.address) AS address,
       if(action = 'updated', s.city, t.city) AS city,
       if(action = 'updated', s.state, t.state) AS state,
       if(action = 'updated', s.zip_code, t.zip_code) AS zip_code, action
FROM stored_patients t JOIN decided USING (patient_id)
LEFT JOIN sent_patients s ON s.sent_no = last_sent
UNION ALL
SELECT (SELECT coalesce(max(patient_id), 0) FROM stored_patients)
           + row_number() OVER (ORDER BY sent_no),
       first_name, last_name, email, address, city, state, zip_code, 'inserted'
FROM sent_patients s ANTI JOIN stored_patients t ON s.who = t.who
