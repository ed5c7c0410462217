-- Each row of a listing page as a typed notice, with its threshold and its detail page.
SELECT r.page_id, r.position, r.script_name, p.notice_type, p.currency, fetched_at, a.notice_url, a.detail_page_id,
       nullif(cells[list_position(cell_fields, 'notice_no')], '') AS notice_no,
       nullif(cells[list_position(cell_fields, 'title')], '') AS local_title,
       coalesce(nullif(cells[list_position(cell_fields, 'buyer')], ''), p.buyer_name) AS buyer_name,
       published.found_time AS publish_date, deadline.found_time AS notice_deadline,
       coalesce(backfill_from, fetched_at::DATE - 1)::TIMESTAMP AS threshold
FROM extract_listing_rows r
JOIN attach_detail_pages a USING (page_id, position)
JOIN portal_pages g USING (page_id)
LEFT JOIN source_profiles p ON p.internal_code = r.script_name
LEFT JOIN dates_in_texts published
       ON published.script_name = r.script_name AND published.text = cells[list_position(cell_fields, 'published')]
LEFT JOIN dates_in_texts deadline
       ON deadline.script_name = r.script_name AND deadline.text = cells[list_position(cell_fields, 'deadline')]
