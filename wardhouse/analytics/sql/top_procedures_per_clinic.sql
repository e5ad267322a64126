-- uses: clinic_visits
SELECT clinic_id, year_id,
       row_number() OVER (PARTITION BY clinic_id, year_id
                          ORDER BY sum(charge) DESC, procedure_id)::INT AS rank_no,
       procedure_id,
       (SELECT procedure_name FROM procedure_list p WHERE p.procedure_id = v.procedure_id
        ORDER BY p.extract_date DESC LIMIT 1) AS procedure_name,
       count(*) AS visit_count, sum(charge) AS charge_total
FROM clinic_visits v WHERE procedure_id IS NOT NULL AND charge IS NOT NULL
GROUP BY clinic_id, year_id, procedure_id
QUALIFY rank_no <= 5
