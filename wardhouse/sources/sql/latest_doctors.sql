SELECT * FROM doctors WHERE extract_date = (SELECT max(extract_date) FROM doctors)
