-- uses: named_files
WITH delivered AS (
    SELECT lower(rtrim(site, ' ')) AS site, file_day AS file_date, landed_at
    FROM named_files
    WHERE feed = 'visits' AND site IS NOT NULL AND year(file_day) BETWEEN 2000 AND 2030
), expected AS (
    SELECT site,
           unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM delivered GROUP BY site
)
SELECT site, file_date, count(landed_at) AS file_count, min(landed_at) AS first_landed_at,
       CASE WHEN file_count = 0 THEN 'missing'
            WHEN first_landed_at < file_date + INTERVAL 25 HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM expected LEFT JOIN delivered USING (site, file_date)
GROUP BY site, file_date
