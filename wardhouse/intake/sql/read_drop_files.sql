-- uses: named_files
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN list_transform(
                    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                    lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ''))
           END AS cells
    FROM (SELECT file_path, feed, site, date_text, unnest(lines) AS line,
                 generate_subscripts(lines, 1)::INT AS line_no
          FROM named_files)
), paired AS (
    SELECT d.file_path, d.line_no, d.feed, d.site, d.date_text, h.cells AS header,
           coalesce(len(d.cells) > len(h.cells), true) AS malformed,
           if(malformed, NULL, d.cells) AS kept
    FROM parsed d JOIN parsed h ON h.file_path = d.file_path AND h.line_no = 1
    WHERE d.line_no > 1 AND d.line <> ''
)
SELECT file_path, line_no, feed, site, date_text AS file_date, malformed,
       kept[list_position(header, 'Time')] AS time_text,
       kept[list_position(header, 'Patient')] AS patient_text,
       kept[list_position(header, 'Doctor')] AS doctor_text,
       kept[list_position(header, 'Procedure')] AS procedure_text,
       kept[list_position(header, 'Charge')] AS charge_text,
       kept[list_position(header, 'FName')] AS first_name,
       kept[list_position(header, 'LName')] AS last_name,
       kept[list_position(header, 'Email')] AS email,
       kept[list_position(header, 'Address')] AS address,
       kept[list_position(header, 'City')] AS city,
       kept[list_position(header, 'State')] AS state,
       kept[list_position(header, 'ZipCode')] AS zip_code
FROM paired
