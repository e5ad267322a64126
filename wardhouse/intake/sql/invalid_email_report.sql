-- uses: patient_lines
SELECT file_path, line_no, site, first_name, last_name, email,
       if(email IS NULL, 'missing', 'invalid') AS problem
FROM patient_lines
WHERE valid_email IS NOT TRUE
