-- The valid landed records with their identity, and whether each is the latest of it.
WITH valid AS (
    SELECT *, record->>'script_name' AS script_name, record->>'notice_no' AS notice_no,
           try_cast(record->>'notice_type' AS BIGINT) AS notice_type, record->>'notice_url' AS notice_url,
           record->>'local_title' AS local_title,
           try_strptime(record->>'publish_date', '%Y/%m/%d %H:%M:%S') AS publish_date
    FROM landed_records WHERE errors = ''
)
SELECT *, 1 = row_number() OVER (PARTITION BY script_name, notice_no, notice_type, notice_url
                                 ORDER BY modified DESC, file_id DESC, position DESC) AS is_latest
FROM valid
