SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS position,
       nullif(caption, '') AS file_name, resolved AS external_url
FROM detail_anchors JOIN resolved_links USING (script_name, link)
WHERE resolved IS NOT NULL AND lower(caption) NOT IN (SELECT key FROM lookup_entries WHERE name = 'skip_caption')
