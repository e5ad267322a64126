SELECT * FROM patients WHERE extract_date = (SELECT max(extract_date) FROM patients)
