-- Every step with its day, time of day and seconds; null where the number can't be one.
SELECT *,
       CASE WHEN run_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(run_date::VARCHAR, '%Y%m%d') END AS run_day,
       CASE WHEN run_time BETWEEN 0 AND 235959 AND run_time // 100 % 100 < 60 AND run_time % 100 < 60
            THEN run_time // 10000 * 3600 + run_time // 100 % 100 * 60 + run_time % 100
       END AS run_second,
       run_day + to_seconds(run_second) AS run_at,
       CASE WHEN run_duration >= 0 AND run_duration // 100 % 100 < 60 AND run_duration % 100 < 60
            THEN run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100
       END::BIGINT AS duration_seconds
FROM job_steps
