SELECT * FROM visits WHERE extract_date = (SELECT max(extract_date) FROM visits)
