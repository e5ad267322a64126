-- uses: load_steps
SELECT * EXCLUDE (is_strict, status) FROM load_steps WHERE NOT is_strict
