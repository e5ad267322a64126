-- uses: source_cells
SELECT table_name, extract_date, row_id, column_name
FROM source_cells
WHERE value IS NULL
  AND table_name || '.' || column_name
      NOT IN ('patients.email', 'patients.address', 'visits.doctor_id')
