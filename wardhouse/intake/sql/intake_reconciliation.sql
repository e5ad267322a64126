-- uses: named_files, read_drop_files, resolve_visits, latest_visits
WITH classed AS (
    SELECT file_path, line_no, max(r.charge) AS charge,
           CASE WHEN count(outcome) = 0 THEN 'rejected'
                WHEN NOT bool_or(outcome = 'resolved') THEN 'unresolved'
                WHEN bool_or(outcome = 'resolved' AND visit_id IS NULL) THEN 'new'
                ELSE 'known' END AS class
    FROM read_drop_files
    LEFT JOIN resolve_visits r USING (file_path, line_no)
    LEFT JOIN latest_visits USING (visit_ts, site_id, patient_id, doctor_id, procedure_id)
    GROUP BY file_path, line_no
)
SELECT file_path, count(line_no) AS data_lines,
       count(*) FILTER (class = 'rejected') AS rejected_lines,
       count(*) FILTER (class = 'unresolved') AS unresolved_lines,
       count(*) FILTER (class = 'known') AS known_lines,
       count(*) FILTER (class = 'new') AS new_lines,
       coalesce(sum(charge) FILTER (class = 'new'), 0) AS new_charge
FROM named_files LEFT JOIN classed USING (file_path)
WHERE feed = 'visits'
GROUP BY file_path
