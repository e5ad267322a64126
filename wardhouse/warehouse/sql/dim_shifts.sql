-- uses: conform_shifts
SELECT row_number() OVER (ORDER BY min(extract_date), shift_id) AS shift_key, shift_id,
       arg_max(shift_start, extract_date) AS shift_start,
       arg_max(shift_end, extract_date) AS shift_end
FROM conform_shifts WHERE NOT rejected
GROUP BY shift_id
