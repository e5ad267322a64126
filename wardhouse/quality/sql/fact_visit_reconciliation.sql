-- uses: visit_outcomes
SELECT coalesce(strftime(visit_ts, '%Y%m')::INT, 0) AS month_id, outcome, count(*) AS visit_count,
       coalesce(sum(charge), 0) AS charge_total
FROM visit_outcomes GROUP BY 1, 2
