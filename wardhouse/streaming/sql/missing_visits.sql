-- The visits that the files bring and the table lacks, each with all the charges that were sent.
-- uses: resolve_visits, latest_visits
SELECT visit_ts, site_id, patient_id, doctor_id, procedure_id, list(charge) AS charges
FROM resolve_visits
ANTI JOIN latest_visits USING (visit_ts, site_id, patient_id, doctor_id, procedure_id)
WHERE outcome = 'resolved'
GROUP BY ALL
