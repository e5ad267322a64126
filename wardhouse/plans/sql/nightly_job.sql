-- A patient is current after the night if their row is accepted, or if they were current before.
-- uses: intake_job, merge_patients, report_doctor_shifts
-- uses: dim_clinics, dim_doctors, dim_patients, dim_procedures
SELECT 'DoctorsShifts' AS collection, shift_date AS report_date, count(*) AS document_count,
       sum(hours_worked)::DECIMAL(38, 4) AS measure_total
FROM report_doctor_shifts GROUP BY shift_date
UNION ALL
SELECT 'PatientsVisits', visit_ts::DATE::VARCHAR, count(*), sum(charge)::DECIMAL(38, 4)
FROM intake_job
WHERE year(visit_ts) BETWEEN 2000 AND 2030 AND abs(charge) < 1000000000000000
  AND site_id // 100 IN (SELECT clinic_id FROM dim_clinics)
  AND coalesce(doctor_id, -1) IN (SELECT doctor_id FROM dim_doctors)
  AND procedure_id IN (SELECT procedure_id FROM dim_procedures)
  AND patient_id IN (
      SELECT patient_id FROM merge_patients
      WHERE first_name || last_name IS NOT NULL AND length(city) <= 100 AND length(state) <= 100
            AND regexp_full_match(trim(zip_code, ' '), '[0-9]{1,9}')
         OR patient_id IN (SELECT patient_id FROM dim_patients WHERE is_current = 1))
GROUP BY 2
