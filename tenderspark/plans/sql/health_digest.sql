SELECT visit_date, log_status, count(*)::INT AS sources, list(internal_code ORDER BY internal_code) AS source_names
FROM run_status GROUP BY ALL
