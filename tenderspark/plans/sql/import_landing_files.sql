SELECT file_id, position, file_name, IF(errors = '', 'valid', 'invalid') AS status, errors,
       IF(errors = '', NULL, false) AS is_posted
FROM landed_records
UNION ALL
SELECT file_id, 0, file_name, 'failed', NULL, NULL FROM json_files WHERE folder = 'notices' AND elements IS NULL
