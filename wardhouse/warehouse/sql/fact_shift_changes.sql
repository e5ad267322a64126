-- uses: load_dates, shift_facts_by_load
WITH later AS (
    SELECT * FROM shift_facts_by_load WHERE NOT is_strict
), earlier AS (
    SELECT f.* REPLACE ((SELECT min(load_date) FROM load_dates WHERE load_date > f.load_date)
                        AS load_date)
    FROM later f
)
SELECT load_date, doctor_shift_id,
       CASE WHEN earlier.hours_worked IS NULL THEN 'insert'
            WHEN later.hours_worked IS NULL THEN 'delete' ELSE 'update' END AS action,
       date_key, clinic_id, shift_id, doctor_id,
       earlier.hours_worked AS old_hours, later.hours_worked AS new_hours
FROM earlier
FULL JOIN later USING (load_date, doctor_shift_id, date_key, clinic_id, shift_id, doctor_id)
WHERE load_date IS NOT NULL AND earlier.hours_worked IS DISTINCT FROM later.hours_worked
