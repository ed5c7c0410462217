WITH landed AS (
    SELECT file_name, [IF(json_type(record, '$.notice_type') LIKE '%BIGINT', record->>'$.notice_type', '')
                       FOR record IN elements] AS types
    FROM json_files WHERE folder = 'notices' AND ends_with(file_name, '.json')
), gathered AS (
    SELECT r.*, count(file_name) AS files, flatten(list(coalesce(types, []))) AS codes
    FROM run_status r LEFT JOIN landed ON starts_with(file_name, internal_code || '_' || visit_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (codes), len(codes) AS notice_count,
       len([c FOR c IN codes IF c IN ('4', '9')]) AS spn,
       len([c FOR c IN codes IF c IN ('5', '6', '8')]) AS rei,
       len([c FOR c IN codes IF c = '7']) AS ca,
       len([c FOR c IN codes IF c IN ('2', '3')]) AS pp,
       len([c FOR c IN codes IF c = '10']) AS prj,
       len([c FOR c IN codes IF c IN ('0', '1', '11', '12', '13', '14', '15', '16')]) AS other,
       'to_be_checked' AS cross_check_status
FROM gathered
