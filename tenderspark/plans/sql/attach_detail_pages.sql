WITH latest AS (
    SELECT * FROM portal_pages WHERE kind = 'detail' AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT r.page_id, position, resolved AS notice_url, d.page_id AS detail_page_id, coalesce(html, row_html) AS notice_text
FROM extract_listing_rows r LEFT JOIN resolved_links USING (script_name, link) LEFT JOIN latest d ON d.url = resolved
