-- Staged patients with a full identity, numbered in the order in which they were sent.
-- uses: stage_new_patients
SELECT *, row_number() OVER (ORDER BY file_date, file_path, line_no) AS sent_no,
       [lower(rtrim(text, ' ')) FOR text IN [first_name, last_name, email]] AS who,
       [lower(rtrim(text, ' ')) FOR text IN [address, city, state, zip_code]] AS place
FROM stage_new_patients
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
