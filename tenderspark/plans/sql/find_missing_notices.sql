SELECT file_id, position, lower(array_to_string(split(script_name, '_')[:2], '_')) AS portal, notice_no, notice_type,
       method_name
FROM import_audit_files a
WHERE script_name IS NOT NULL AND notice_no IS NOT NULL AND publish_date >= '2024-04-26'
  AND NOT EXISTS (
      SELECT 1 FROM tender t
      WHERE t.update_date >= '2024-04-26' AND t.notice_no = a.notice_no
        AND split(lower(t.script_name), '_')[:2] = split(lower(a.script_name), '_')[:2]
  )
