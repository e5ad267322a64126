-- The readable new-patient lines, and whether their email is valid.
-- uses: named_files, read_drop_files
SELECT l.*, file_day,
       regexp_full_match(
           email, replace('W+([.-]W+)*@W+([.-]W+)*\.W{2,3}', 'W', '[\pL\pN_]')) AS valid_email
FROM read_drop_files l JOIN named_files USING (file_path)
WHERE l.feed = 'patients' AND NOT malformed
