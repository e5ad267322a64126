-- uses: latest_visits
WITH gaps AS (
    SELECT *, visit_ts::DATE - lag(visit_ts::DATE) OVER (PARTITION BY patient_id ORDER BY visit_ts)
                  AS gap
    FROM latest_visits WHERE patient_id IS NOT NULL AND visit_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
                  OVER (PARTITION BY patient_id ORDER BY visit_ts)::INT AS episode_no
    FROM gaps
)
SELECT patient_id, episode_no, min(visit_ts) AS first_visit_ts, max(visit_ts) AS last_visit_ts,
       count(*) AS visit_count, count(DISTINCT doctor_id) AS doctor_count,
       coalesce(sum(charge), 0) AS charge_total
FROM numbered GROUP BY ALL
