-- uses: latest_visits
WITH priced AS (
    SELECT procedure_id, visit_id, strftime(visit_ts, '%Y%m')::INT AS month_id, v.charge,
           coalesce(arg_max(p.charge, p.extract_date) FILTER (p.extract_date <= visit_ts::DATE),
                    arg_min(p.charge, p.extract_date)) AS list_price
    FROM latest_visits v JOIN procedure_list p USING (procedure_id)
    WHERE visit_ts IS NOT NULL AND v.charge IS NOT NULL AND p.charge IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT procedure_id, month_id, count(*) AS visit_count, sum(charge) AS charged_total,
       sum(list_price) AS list_total, count(*) FILTER (charge > list_price) AS above_count,
       count(*) FILTER (charge < list_price) AS below_count
FROM priced GROUP BY ALL
