-- The patients with the address of their newest line. Those that the files add have no id here.
-- uses: sent_patients, stored_patients
WITH winners AS (
    SELECT * FROM sent_patients QUALIFY sent_no = max(sent_no) OVER (PARTITION BY who)
)
SELECT patient_id AS old_id,
       if(patient_id IS NULL, s.first_name, t.first_name) AS first_name,
       if(patient_id IS NULL, s.last_name, t.last_name) AS last_name,
       if(patient_id IS NULL, s.email, t.email) AS email,
       if(sent_no IS NULL, t.address, s.address) AS address,
       if(sent_no IS NULL, t.city, s.city) AS city,
       if(sent_no IS NULL, t.state, s.state) AS state,
       if(sent_no IS NULL, t.zip_code, s.zip_code) AS zip_code,
       patient_id IS NULL AS inserted
FROM stored_patients t FULL JOIN winners s ON s.who = t.who
