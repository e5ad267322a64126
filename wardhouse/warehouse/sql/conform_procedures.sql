SELECT *,
       (length(procedure_name) <= 100 AND length(procedure_desc) <= 1000
        AND charge IS NOT NULL) IS NOT TRUE AS rejected
FROM procedure_list
