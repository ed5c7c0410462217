SELECT run_date, status, count(*) AS files, sum(records)::BIGINT AS records,
       list(file_name ORDER BY file_name) AS file_names
FROM (
    SELECT modified::DATE AS run_date, status, file_id, file_name, count(errors) AS records
    FROM import_landing_files JOIN inbox_files USING (file_id, file_name) GROUP BY ALL
) GROUP BY ALL
