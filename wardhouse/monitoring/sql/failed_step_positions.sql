-- uses: failed_steps_by_run
SELECT run_at, generate_subscripts(step_list, 1) AS position, step_count,
       unnest(step_list, recursive := true)
FROM failed_steps_by_run
