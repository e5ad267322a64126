SELECT * FROM procedure_list WHERE extract_date = (SELECT max(extract_date) FROM procedure_list)
