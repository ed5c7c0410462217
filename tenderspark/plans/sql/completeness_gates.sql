SELECT posting_id, notice_title IS NOT NULL AND local_title IS NOT NULL AND publish_date IS NOT NULL AS is_complete,
       concat_ws(',', IF(notice_title IS NULL, 'notice_title', NULL), IF(local_title IS NULL, 'local_title', NULL),
                 IF(publish_date IS NULL, 'publish_date', NULL)) AS missing,
       coalesce(a.kept, 0)::INT AS attachments_kept, coalesce(a.total - a.kept, 0)::INT AS attachments_dropped,
       coalesce(l.kept, 0)::INT AS lots_kept, coalesce(l.total - l.kept, 0)::INT AS lots_dropped,
       coalesce(len([c FOR c IN tender_criteria IF c.tender_criteria_weight > 0]), 0)::INT AS criteria_kept,
       (coalesce(len(tender_criteria), 0) - criteria_kept)::INT AS criteria_dropped
FROM tender
LEFT JOIN (
    SELECT posting_id, count(*) AS total, count(external_url || file_description) AS kept FROM attachments GROUP BY ALL
) a USING (posting_id)
LEFT JOIN (
    SELECT posting_id, count(*) AS total, count(nullif(lot_title, '')) AS kept FROM lot_details GROUP BY ALL
) l USING (posting_id)
