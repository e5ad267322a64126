-- uses: stage_visits
SELECT lower(rtrim(site, ' ')) AS site, visit_date, count(DISTINCT file_path) AS file_count,
       count(*) AS line_count, count(*) - count(doctor_id) AS no_doctor_count,
       coalesce(sum(charge), 0) AS charge_total
FROM stage_visits GROUP BY 1, 2
