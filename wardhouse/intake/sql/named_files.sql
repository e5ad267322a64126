-- The files of either feed, with what their paths say and their lines.
SELECT file_path, landed_at,
       CASE substr(parts[-1], 9, 3) WHEN 'Vis' THEN 'visits' WHEN 'New' THEN 'patients' END AS feed,
       nullif(parts[-2], '') AS site,
       substr(parts[-1], 1, 8) AS date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text NOT LIKE '0000%'
            THEN try_strptime(date_text, '%Y%m%d')::DATE END AS file_day,
       regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
FROM (SELECT *, string_split(file_path, '/') AS parts FROM drop_files)
WHERE feed IS NOT NULL
