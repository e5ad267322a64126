SELECT DISTINCT *,
       (length(clinic_name) <= 100 AND length(city) <= 100 AND length(state) <= 100
        AND length(zip_code) <= 5) IS NOT TRUE AS rejected
FROM clinics
