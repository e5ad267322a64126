-- uses: latest_doctor_shifts, dim_clinics, dim_doctors, dim_shifts
SELECT DISTINCT doctor_shift_id, date_diff('day', DATE '1999-12-31', shift_date::DATE) AS date_key,
       clinic_id, shift_id, doctor_id,
       ((hour(shift_end::TIME) - hour(shift_start::TIME) + 23) % 24 + 1)::INT AS hours_worked
FROM latest_doctor_shifts
JOIN dim_clinics USING (clinic_id) JOIN dim_doctors USING (doctor_id) JOIN dim_shifts USING (shift_id)
WHERE year(shift_date) BETWEEN 2000 AND 2030 AND shift_date = shift_date::DATE
