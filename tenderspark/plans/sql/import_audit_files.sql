WITH records AS (
    SELECT file_id, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS record
    FROM json_files WHERE folder = 'audit'
), timed AS (
    SELECT *, [try_strptime(regexp_extract(text, '^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d$'), '%Y/%m/%d %H:%M:%S')
               FOR text IN json_extract_string(record, ['$.publish_date', '$.notice_deadline', '$.crawled_at'])
              ] AS times
    FROM records WHERE json_type(record) = 'OBJECT'
)
SELECT file_id, position, sha256(to_json(struct_pack(file_id, position))::VARCHAR) AS id,
       record->>'script_name' AS script_name, record->>'notice_no' AS notice_no,
       IF(json_type(record, '$.notice_type') LIKE '%BIGINT', try_cast(record->>'notice_type' AS BIGINT), NULL)
           AS notice_type,
       record->>'local_title' AS local_title, record->>'notice_url' AS notice_url,
       times[1] AS publish_date, times[2] AS notice_deadline, times[3] AS crawled_at,
       TIMESTAMP '2024-06-01' AS update_date, NULL::VARCHAR AS method_name
FROM timed
