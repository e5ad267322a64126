-- uses: resolve_visits, merge_patients, latest_visits, latest_procedures
SELECT * EXCLUDE (extract_date), false AS inserted FROM latest_visits
UNION ALL
SELECT (SELECT coalesce(max(visit_id), 0) FROM latest_visits)
           + row_number() OVER (ORDER BY file_path, line_no, site_id),
       visit_ts, site_id, patient_id, doctor_id, procedure_id, charge, true
FROM resolve_visits
ANTI JOIN latest_visits USING (visit_ts, site_id, patient_id, doctor_id, procedure_id)
WHERE outcome NOT IN ('unknown_site', 'unknown_doctor')
  AND patient_id IN (SELECT patient_id FROM merge_patients)
  AND procedure_id IN (SELECT procedure_id FROM latest_procedures)
