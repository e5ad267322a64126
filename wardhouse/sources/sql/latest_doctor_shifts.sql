SELECT * FROM doctor_shifts WHERE extract_date = (SELECT max(extract_date) FROM doctor_shifts)
