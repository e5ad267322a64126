-- uses: report_doctor_shifts, report_patient_visits, report_visit_procedures
-- uses: job_history_top, log_view, monitoring_job, load_dates
WITH shown(view_name, label, measure) AS (
    SELECT 'report_doctor_shifts', clinic_name, hours_worked FROM report_doctor_shifts
    UNION ALL SELECT 'report_patient_visits', patient_state, charge FROM report_patient_visits
    UNION ALL SELECT 'report_visit_procedures', procedure_name, charge FROM report_visit_procedures
    UNION ALL SELECT 'job_history_top', run_status, duration_seconds FROM job_history_top
    UNION ALL SELECT 'log_view', etl_date, NULL FROM log_view
    UNION ALL
    SELECT 'row_counts', table_name,
           if(table_name = 'dim_dates' AND NOT EXISTS (FROM load_dates), 0, row_count)
    FROM monitoring_job
)
SELECT view_name, label, count(*) AS view_rows,
       coalesce(sum(measure), 0)::DECIMAL(38, 4) AS measure_total
FROM shown GROUP BY view_name, label
