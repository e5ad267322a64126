-- uses: duties
SELECT a.doctor_shift_id, doctor_id, a.starts_at, a.ends_at, count(*) AS overlap_count,
       bool_or(a.clinic_id <> b.clinic_id) AS other_clinic
FROM duties a JOIN duties b USING (doctor_id)
WHERE a.doctor_shift_id <> b.doctor_shift_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
