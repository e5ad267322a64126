-- uses: resolve_visits, latest_visits
SELECT visit_id, file_path, line_no, v.charge AS stored_charge, r.charge AS sent_charge,
       (r.charge::DECIMAL(19, 2) - v.charge)::DECIMAL(19, 2) AS difference
FROM resolve_visits r
JOIN latest_visits v USING (visit_ts, site_id, patient_id, doctor_id, procedure_id)
WHERE outcome = 'resolved' AND r.charge IS DISTINCT FROM v.charge
