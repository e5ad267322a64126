-- Each procedure's charges in order, in which to find the position of an estimated quantile.
-- uses: latest_visits
SELECT procedure_id, list(charge ORDER BY charge) AS charges
FROM latest_visits WHERE procedure_id IS NOT NULL AND charge IS NOT NULL
GROUP BY procedure_id
