SELECT internal_code, visit_date, coalesce(log_status, 'Not Executed') AS log_status,
       coalesce(start_time, 'NA') AS start_time, coalesce(end_time, 'NA') AS end_time
FROM (
    SELECT DISTINCT internal_code, log_date AS visit_date FROM app_sources, (SELECT DISTINCT log_date FROM log_lines)
    WHERE status IN (1, 2, 4, 13, 15, 16, 17) AND internal_code IS NOT NULL
) LEFT JOIN stream_run_status ON script_name = internal_code AND log_date = visit_date
