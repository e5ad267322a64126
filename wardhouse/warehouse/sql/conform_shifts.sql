SELECT DISTINCT *,
       (regexp_full_match(shift_start, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        AND regexp_full_match(shift_end, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'))
       IS NOT TRUE AS rejected
FROM shifts
