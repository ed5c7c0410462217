SELECT r.row_id, p.found_time AS publish_date, d.found_time AS deadline_date, o.found_time AS opening_date,
       concat_ws(',',
                 IF(p.found_time IS NULL AND trim(published_text, $space) <> '', 'publish_date', NULL),
                 IF(d.found_time IS NULL AND trim(deadline_text, $space) <> '', 'deadline_date', NULL),
                 IF(o.found_time IS NULL AND trim(opening_text, $space) <> '', 'opening_date', NULL)) AS errors
FROM profiled_rows r
LEFT JOIN dates_in_texts p ON p.script_name = r.script_name AND p.text = r.published_text
LEFT JOIN dates_in_texts d ON d.script_name = r.script_name AND d.text = r.deadline_text
LEFT JOIN dates_in_texts o ON o.script_name = r.script_name AND o.text = r.opening_text
