-- uses: patient_lines
SELECT * FROM (
    SELECT file_path, line_no, site, file_day AS file_date, first_name, last_name,
           if(valid_email, email, email || ' (error)') AS email, address, city, state, zip_code
    FROM patient_lines)
WHERE file_date IS NOT NULL
  AND (length(email) > 100 OR length(address) > 100 OR length(first_name) > 50
       OR length(last_name) > 50 OR length(city) > 50 OR length(state) > 50
       OR length(zip_code) > 20 OR length(site) > 20) IS NOT TRUE
