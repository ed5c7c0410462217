WITH records AS (
    SELECT 'tender' AS table_name, posting_id, to_json(t) AS record FROM tender t
    UNION ALL SELECT 'customer_details', posting_id, to_json(t) FROM customer_details t
    UNION ALL SELECT 'lot_details', posting_id, to_json(t) FROM lot_details t
    UNION ALL SELECT 'award_details', posting_id, to_json(t) FROM award_details t
    UNION ALL SELECT 'attachments', posting_id, to_json(t) FROM attachments t
), cells AS (
    SELECT table_name, posting_id, cell.key AS field_name,
           CASE json_type(cell.value) WHEN 'VARCHAR' THEN trim(cell.value->>'$', $space) <> ''
                WHEN 'ARRAY' THEN json_array_length(cell.value) > 0
                ELSE json_type(cell.value) <> 'NULL' END AS is_filled
    FROM (SELECT table_name, posting_id, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS cell FROM records)
), counted AS (
    SELECT script_name, table_name, field_name, count(*) AS total, count(*) FILTER (is_filled) AS filled,
           max(crawled_at) FILTER (is_filled) AS last_filled
    FROM cells JOIN tender USING (posting_id) GROUP BY ALL
), failures AS (
    FROM log_lines WHERE contains(line_text, 'Exception in ')
)
SELECT script_name, table_name, field_name, coalesce(total, 0) AS total_rows, coalesce(filled, 0) AS filled_rows,
       filled / total AS fill_rate, last_filled,
       (SELECT count(*) FROM failures l
        WHERE l.script_name = s.script_name
          AND contains(line_text, 'Exception in ' || f.field_name || ':')) AS logged_errors
FROM (SELECT DISTINCT script_name FROM tender WHERE script_name IS NOT NULL) s
CROSS JOIN (SELECT DISTINCT table_name, field_name FROM cells) f
LEFT JOIN counted USING (script_name, table_name, field_name)
