-- Each record of the notice files with the keys that break their rule.
SELECT *, concat_ws(',',
    IF(json_type(record, '$.script_name') = 'VARCHAR' AND (record->>'$.script_name') <> '', NULL, 'script_name'),
    IF(json_type(record, '$.local_title') = 'VARCHAR' AND (record->>'$.local_title') <> '', NULL, 'local_title'),
    IF(json_type(record, '$.notice_type') IN ('BIGINT', 'UBIGINT')
       AND try_cast(record->>'$.notice_type' AS BIGINT) BETWEEN 0 AND 16, NULL, 'notice_type'),
    IF(strftime(try_strptime(record->>'$.publish_date', '%Y/%m/%d %H:%M:%S'), '%Y/%m/%d %H:%M:%S')
       = (record->>'$.publish_date'), NULL, 'publish_date'),
    IF(coalesce(json_type(record, '$.vat'), 'NULL') = 'NULL'
       OR json_type(record, '$.vat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND try_cast(record->>'$.vat' AS DOUBLE) BETWEEN 0 AND 100, NULL, 'vat'),
    IF(coalesce(json_type(record, '$.cpvs'), 'NULL') = 'NULL'
       OR json_type(record, '$.cpvs') = 'ARRAY'
          AND json_array_length(record, '$.cpvs')
              = len([code FOR code IN (record->'$.cpvs[*].cpv_code')::JSON[]
                     IF regexp_full_match(code::VARCHAR, '"\d{8}"')]),
       NULL, 'cpvs')) AS errors
FROM (
    SELECT file_id, file_name, modified, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS record
    FROM json_files WHERE folder = 'notices'
)
