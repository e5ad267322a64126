-- uses: visit_details
SELECT * EXCLUDE (procedure_desc) FROM visit_details
