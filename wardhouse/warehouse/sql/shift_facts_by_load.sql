-- The shift fact after each load.
-- uses: load_dates, members_by_load
SELECT DISTINCT l.load_date, l.is_strict, doctor_shift_id,
       date_diff('day', DATE '1999-12-31', shift_date::DATE) AS date_key,
       clinic_id, shift_id, doctor_id, s.hours AS hours_worked
FROM (SELECT *,
             (SELECT max(extract_date) FROM doctor_shifts WHERE extract_date <= load_date) AS mirrored
      FROM load_dates) l
JOIN doctor_shifts ON extract_date = mirrored
JOIN members_by_load c ON c.load_date = l.load_date AND c.is_strict = l.is_strict
                      AND c.table_name = 'dim_clinics' AND c.id = clinic_id
JOIN members_by_load d ON d.load_date = l.load_date AND d.is_strict = l.is_strict
                      AND d.table_name = 'dim_doctors' AND d.id = doctor_id
JOIN members_by_load s ON s.load_date = l.load_date AND s.is_strict = l.is_strict
                      AND s.table_name = 'dim_shifts' AND s.id = shift_id
WHERE year(shift_date) BETWEEN 2000 AND 2030 AND shift_date = shift_date::DATE
