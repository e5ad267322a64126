-- uses: load_steps
SELECT * EXCLUDE (is_strict) FROM load_steps WHERE is_strict
