SELECT n.page_id, position, script_name, notice_no, local_title, buyer_name, publish_date, notice_deadline, notice_url,
       notice_type, currency, value AS type_of_procedure,
       (SELECT count(*) FROM extract_attachment_links l WHERE l.page_id = n.detail_page_id)::INT AS attachments
FROM listed_notices n
LEFT JOIN extract_labelled_fields f ON f.page_id = n.detail_page_id AND field_name = 'procedure'
LEFT JOIN lookup_values ON name = 'procedure' AND key = lower(field_value)
WHERE publish_date IS NULL OR publish_date >= threshold
QUALIFY row_number() OVER (PARTITION BY script_name, notice_no, notice_url ORDER BY fetched_at, n.page_id, position) = 1
