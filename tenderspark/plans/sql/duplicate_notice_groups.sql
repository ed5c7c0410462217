WITH RECURSIVE notices AS (
    SELECT posting_id, notice_type,
           nullif(trim(COLUMNS('^(identifier|script_name|notice_no|notice_url|additional_tender_url)$'), $space), '')
    FROM tender
), cited AS (
    SELECT a.posting_id AS a, min(b.posting_id) AS b
    FROM notices a JOIN notices b ON a.additional_tender_url = b.notice_url GROUP BY ALL HAVING count(*) = 1
), links AS (
    SELECT a, b FROM cited
    UNION SELECT b, a FROM cited
    UNION SELECT a.posting_id, b.posting_id FROM notices a JOIN notices b USING (identifier)
    UNION SELECT a.posting_id, b.posting_id FROM notices a JOIN notices b USING (script_name, notice_no, notice_type)
), reached AS (
    SELECT posting_id, posting_id AS other FROM tender
    UNION
    SELECT posting_id, b FROM reached JOIN links ON a = other
)
SELECT posting_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY update_date DESC NULLS LAST, posting_id DESC) = 1 AS is_latest
FROM (SELECT posting_id, min(other) AS group_id FROM reached GROUP BY ALL) JOIN tender USING (posting_id)
