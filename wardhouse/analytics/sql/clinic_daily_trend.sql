-- uses: clinic_visits
WITH days AS (
    SELECT clinic_id, unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE
                          AS visit_date
    FROM clinic_visits GROUP BY clinic_id
), daily AS (
    SELECT clinic_id, visit_date, count(visit_id) AS visit_count,
           coalesce(sum(charge), 0) AS charge_total
    FROM days LEFT JOIN clinic_visits USING (clinic_id, visit_date) GROUP BY ALL
)
SELECT *,
       sum(visit_count) OVER (PARTITION BY clinic_id ORDER BY visit_date
                              RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS visits_7d,
       sum(charge_total) OVER (PARTITION BY clinic_id, year(visit_date) ORDER BY visit_date)
           AS charge_ytd
FROM daily
