-- The patients before intake, with the values that the merge compares.
-- uses: latest_patients
SELECT *,
       [lower(rtrim(text, ' ')) FOR text IN [first_name, last_name, email]] AS who,
       [lower(rtrim(text, ' ')) FOR text IN [address, city, state, zip_code]] AS place
FROM latest_patients
