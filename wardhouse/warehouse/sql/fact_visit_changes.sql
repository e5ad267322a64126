-- uses: load_dates, visit_facts_by_load
WITH later AS (
    SELECT * FROM visit_facts_by_load WHERE usable AND NOT is_strict
), earlier AS (
    SELECT f.* REPLACE ((SELECT min(load_date) FROM load_dates WHERE load_date > f.load_date)
                        AS load_date)
    FROM later f
)
SELECT load_date, visit_id,
       CASE WHEN earlier.charge IS NULL THEN 'insert' WHEN later.charge IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       date_key, clinic_id, patient_id, patient_start_date, doctor_id, procedure_id,
       earlier.charge AS old_charge, later.charge AS new_charge
FROM earlier FULL JOIN later USING (load_date, visit_id, date_key, clinic_id, patient_id,
                                    patient_start_date, doctor_id, procedure_id)
WHERE load_date IS NOT NULL AND earlier.charge IS DISTINCT FROM later.charge
