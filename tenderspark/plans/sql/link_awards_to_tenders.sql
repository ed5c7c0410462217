WITH results AS (
    SELECT l.posting_id, count(DISTINCT nullif(trim(bidder_name, $space), '')) AS winners,
           sum(netawardvaluelc) AS awarded_value
    FROM award_details JOIN lot_details l USING (lot_id) GROUP BY ALL
)
SELECT a.posting_id, t.posting_id AS tender_posting_id,
       (a.publish_date::DATE - t.publish_date::DATE)::INT AS days_to_award, t.netbudgetlc AS budget,
       coalesce(winners, 0)::INT AS winners, awarded_value
FROM numbered_notices a
LEFT JOIN numbered_notices t ON t.notice_type = 4 AND t.portal = a.portal AND t.own_number = a.related_number
LEFT JOIN results r ON r.posting_id = a.posting_id
WHERE a.notice_type = 7
QUALIFY row_number() OVER (PARTITION BY a.posting_id ORDER BY t.posting_id) = 1
