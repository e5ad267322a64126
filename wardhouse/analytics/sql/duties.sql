-- Each worked shift as a span of time.
-- uses: latest_doctor_shifts, dim_shifts
SELECT DISTINCT doctor_shift_id, doctor_id, clinic_id,
       shift_date::DATE + shift_start::TIME AS starts_at,
       shift_date::DATE + (shift_end <= shift_start)::INT + shift_end::TIME AS ends_at
FROM latest_doctor_shifts JOIN dim_shifts USING (shift_id)
WHERE shift_date IS NOT NULL AND clinic_id IS NOT NULL AND doctor_id IS NOT NULL
