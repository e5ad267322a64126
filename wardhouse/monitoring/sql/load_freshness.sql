-- uses: log_outcomes
WITH streaks AS (
    SELECT job_id, etl_action, successes, count(*) AS entries, count(*) FILTER (failed) AS errors,
           max(logged_at) FILTER (NOT failed) AS success_at
    FROM (SELECT *, count(*) FILTER (NOT failed)
                        OVER (PARTITION BY job_id, etl_action ORDER BY logged_at, log_id) AS successes
          FROM log_outcomes WHERE etl_action IS NOT NULL)
    GROUP BY ALL
)
SELECT job_id, etl_action, sum(entries)::BIGINT AS entry_count, sum(errors)::BIGINT AS error_count,
       max(success_at) AS last_success_at, arg_max(errors, successes) AS errors_since_success,
       max(errors) AS longest_error_streak
FROM streaks GROUP BY job_id, etl_action
