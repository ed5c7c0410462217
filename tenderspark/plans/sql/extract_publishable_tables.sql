SELECT * FROM (
    SELECT 'tender' AS table_name, posting_id::VARCHAR AS row_key, posting_id FROM tender
    UNION ALL SELECT 'customer_details', address_id::VARCHAR, posting_id FROM customer_details
    UNION ALL SELECT 'attachments', id, posting_id FROM attachments
    UNION ALL SELECT 'lot_details', lot_id, posting_id FROM lot_details
    UNION ALL SELECT 'award_details', id, l.posting_id FROM award_details JOIN lot_details l USING (lot_id)
) SEMI JOIN exportable_notices USING (posting_id)
