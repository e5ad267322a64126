-- What each dimension is sent, and whether anything in the same extract is rejected.
-- uses: conform_clinics, conform_doctors, conform_patients, conform_procedures, conform_shifts
SELECT *, bool_or(rejected) OVER (PARTITION BY table_name, extract_date) AS spoiled
FROM (SELECT 'dim_clinics' AS table_name, clinic_id AS id, extract_date, rejected, NULL AS hours
      FROM conform_clinics
      UNION ALL SELECT 'dim_doctors', doctor_id, extract_date, rejected, NULL FROM conform_doctors
      UNION ALL SELECT 'dim_patients', patient_id, extract_date, rejected, NULL FROM conform_patients
      UNION ALL
      SELECT 'dim_procedures', procedure_id, extract_date, rejected, NULL FROM conform_procedures
      UNION ALL
      SELECT 'dim_shifts', shift_id, extract_date, rejected,
             (hour(try_cast(shift_end AS TIME)) - hour(try_cast(shift_start AS TIME)) + 23) % 24 + 1
      FROM conform_shifts)
