-- uses: report_doctor_shifts, report_patient_visits
SELECT 'DoctorsShifts' AS collection, row_number() OVER (ORDER BY doctor_shift_id) - 1 AS doc_id,
       shift_date AS report_date, clinic_name, clinic_city, clinic_state, doctor_full_name,
       shift_id, shift_start, shift_end, hours_worked
FROM report_doctor_shifts
UNION ALL BY NAME
SELECT 'PatientsVisits' AS collection, row_number() OVER (ORDER BY visit_id) - 1 AS doc_id,
       visit_date AS report_date, * EXCLUDE (visit_id, visit_date)
FROM report_patient_visits
