SELECT *, (length(full_name) <= 200 AND length(email) <= 100 AND length(city) <= 100
           AND length(state) <= 100 AND length(zip_code) <= 5) IS NOT TRUE AS rejected
FROM (SELECT doctor_id, extract_date, first_name || ' ' || last_name AS full_name, email,
             trim(city, ' ') AS city,
             if(length(trim(state, ' ')) > 2, '(ERROR) ', '') || trim(state, ' ') AS state, zip_code
      FROM doctors WHERE doctor_id <> -1
      UNION
      SELECT -1, extract_date, 'No Doctor', 'N/A', 'N/A', 'N/A', '0' FROM doctors)
