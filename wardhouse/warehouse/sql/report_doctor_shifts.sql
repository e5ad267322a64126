-- uses: fact_doctor_shifts, dim_clinics, dim_doctors, dim_shifts
SELECT doctor_shift_id, (DATE '1999-12-31' + date_key::INT)::VARCHAR AS shift_date, clinic_name,
       c.city AS clinic_city, c.state AS clinic_state, shift_id, shift_start, shift_end,
       full_name AS doctor_full_name, hours_worked
FROM fact_doctor_shifts
JOIN dim_clinics c USING (clinic_id) JOIN dim_doctors USING (doctor_id)
JOIN dim_shifts USING (shift_id)
