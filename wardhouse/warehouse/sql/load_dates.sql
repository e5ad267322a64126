-- Every load date, once for the ordinary and once for the strict load.
SELECT extract_date AS load_date, is_strict
FROM (SELECT extract_date FROM clinics UNION SELECT extract_date FROM doctors
      UNION SELECT extract_date FROM patients UNION SELECT extract_date FROM procedure_list
      UNION SELECT extract_date FROM shifts UNION SELECT extract_date FROM doctor_shifts
      UNION SELECT extract_date FROM visits), (VALUES (false), (true)) modes(is_strict)
