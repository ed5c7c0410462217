-- One merge of all files, with all columns but the id.
WITH landed AS (
    SELECT (script_name, notice_no, notice_type, notice_url) AS identity, record->>'notice_title' AS notice_title,
           [c->>'org_name' FOR c IN json_extract(record, '$.customer_details[*]') IF json_type(c) = 'OBJECT'] AS buyers,
           [c->>'external_url' FOR c IN json_extract(record, '$.attachments[*]') IF json_type(c) = 'OBJECT'] AS urls,
           [c->>'lot_title' FOR c IN json_extract(record, '$.lot_details[*]') IF json_type(c) = 'OBJECT'] AS lots,
           [c->>'bidder_name' FOR c IN json_extract(record, '$.lot_details[*].award_details[*]')
                IF json_type(c) = 'OBJECT'] AS winners
    FROM valid_records WHERE is_latest
)
SELECT m.* EXCLUDE (action), l.notice_title, stored_id IS NULL OR is_published AS is_published,
       buyers AS buyer_names, urls AS attachment_urls, lots AS lot_titles, winners
FROM merge_landed_notices m
JOIN landed l ON identity IS NOT DISTINCT FROM (m.script_name, m.notice_no, m.notice_type, m.notice_url)
LEFT JOIN tender ON posting_id = stored_id
WHERE action <> 'kept'
UNION ALL
SELECT m.* EXCLUDE (action), notice_title, is_published,
       coalesce((SELECT list(org_name ORDER BY address_id) FROM customer_details WHERE posting_id = stored_id), []),
       coalesce((SELECT list(external_url ORDER BY id) FROM attachments WHERE posting_id = stored_id), []),
       coalesce((SELECT list(lot_title ORDER BY lot_id) FROM lot_details WHERE posting_id = stored_id), []),
       coalesce((SELECT list(bidder_name ORDER BY lot_id, id)
                 FROM lot_details l JOIN award_details USING (lot_id) WHERE l.posting_id = stored_id), [])
FROM merge_landed_notices m JOIN tender ON posting_id = stored_id
WHERE action = 'kept'
