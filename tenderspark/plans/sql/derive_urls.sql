WITH parts AS (
    SELECT row_id, notice_no, resolved, split_part(resolved, '#', 1) AS address,
           [p FOR p IN split(regexp_extract(address, '(?s)\?(.*)', 1), '&') IF split_part(p, '=', 1) = 'id'][1] AS id,
           nullif(coalesce(id[4:], split(split_part(address, '?', 1), '/')[-1]), '') AS url_id
    FROM profiled_rows r
    LEFT JOIN resolved_links l ON l.script_name = r.script_name AND l.link = trim(r.link, $space)
)
SELECT row_id, resolved AS notice_url, url_id, coalesce(nullif(trim(notice_no, $space), ''), url_id) AS notice_no
FROM parts
