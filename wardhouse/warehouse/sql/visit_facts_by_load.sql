-- The visits that each load covers; "usable" is false for a bad charge or an unknown doctor.
-- uses: load_dates, members_by_load, patient_versions
SELECT l.load_date, l.is_strict, visit_id,
       date_diff('day', DATE '1999-12-31', visit_ts::DATE) AS date_key, site_id // 100 AS clinic_id,
       v.patient_id, p.start_date AS patient_start_date, coalesce(v.doctor_id, -1) AS doctor_id,
       procedure_id, try_cast(v.charge AS DECIMAL(19, 4)) AS charge,
       try_cast(v.charge AS DECIMAL(19, 4)) IS NOT NULL AND EXISTS (
           FROM members_by_load m
           WHERE m.load_date = l.load_date AND m.is_strict = l.is_strict
             AND table_name = 'dim_doctors' AND id = coalesce(v.doctor_id, -1)) AS usable
FROM (SELECT *, (SELECT max(extract_date) FROM visits WHERE extract_date <= load_date) AS mirrored
      FROM load_dates) l
JOIN visits v ON v.extract_date = mirrored
JOIN patient_versions p
  ON p.patient_id = v.patient_id AND p.is_strict = l.is_strict
 AND p.start_date <= l.load_date AND coalesce(p.end_date, DATE '9999-12-31') > l.load_date
JOIN members_by_load c ON c.load_date = l.load_date AND c.is_strict = l.is_strict
                      AND c.table_name = 'dim_clinics' AND c.id = site_id // 100
JOIN members_by_load r ON r.load_date = l.load_date AND r.is_strict = l.is_strict
                      AND r.table_name = 'dim_procedures' AND r.id = procedure_id
WHERE year(visit_ts) BETWEEN 2000 AND 2030
