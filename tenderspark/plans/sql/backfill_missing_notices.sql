SELECT row_id, script_name, trim(r.notice_no, $space) AS notice_no, nullif(trim(title, $space), '') AS local_title,
       notice_url, publish_date
FROM profiled_rows r JOIN derive_urls USING (row_id) JOIN normalize_dates USING (row_id)
SEMI JOIN find_missing_notices m
       ON m.portal = lower(array_to_string(split(script_name, '_')[:2], '_'))
      AND m.notice_no = nullif(trim(r.notice_no, $space), '')
