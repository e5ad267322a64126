-- uses: latest_visits, duties
SELECT visit_id, v.doctor_id, site_id // 100 AS clinic_id, visit_ts,
       if(count(doctor_shift_id) > 0, 'other_clinic', 'off_duty') AS reason
FROM latest_visits v
LEFT JOIN duties d ON d.doctor_id = v.doctor_id AND starts_at <= visit_ts AND visit_ts < ends_at
WHERE visit_ts IS NOT NULL AND site_id IS NOT NULL AND v.doctor_id IS NOT NULL
GROUP BY visit_id, v.doctor_id, site_id, visit_ts
HAVING count(*) FILTER (d.clinic_id = site_id // 100) = 0
