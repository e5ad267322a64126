-- Every value of every extract as text, one row each.
WITH cells AS (
    FROM (SELECT 'clinics' AS table_name, COLUMNS(*)::VARCHAR FROM clinics)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (clinic_name, city, state, zip_code))
    UNION
    FROM (SELECT 'doctors', COLUMNS(*)::VARCHAR FROM doctors)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (first_name, last_name, email, city, state, zip_code))
    UNION
    FROM (SELECT 'patients', COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (first_name, last_name, email, address, city, state, zip_code))
    UNION
    FROM (SELECT 'procedure_list', COLUMNS(*)::VARCHAR FROM procedure_list)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (procedure_name, procedure_desc, charge))
    UNION
    FROM (SELECT 'shifts', COLUMNS(*)::VARCHAR FROM shifts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (shift_start, shift_end))
    UNION
    FROM (SELECT 'doctor_shifts', COLUMNS(*)::VARCHAR FROM doctor_shifts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (shift_date, clinic_id, shift_id, doctor_id))
    UNION
    FROM (SELECT 'visits', COLUMNS(*)::VARCHAR FROM visits)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (visit_ts, site_id, patient_id, doctor_id, procedure_id, charge))
)
SELECT table_name, extract_date::DATE AS extract_date, row_id::BIGINT AS row_id, column_name, value
FROM cells named(table_name, row_id, extract_date, column_name, value)
