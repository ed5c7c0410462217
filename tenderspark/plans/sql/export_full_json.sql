-- All columns but the document's text.
WITH lots AS (
    SELECT posting_id, list(lot_id ORDER BY lot_id) AS ids, sum(lot_grossbudget_lc) AS gross,
           sum(len(lot_cpvs)) AS codes, sum(len(lot_criteria)) AS criteria
    FROM lot_details GROUP BY posting_id
)
SELECT posting_id, script_name,
       (499 + row_number() OVER (PARTITION BY script_name ORDER BY posting_id)) // 500 AS file_no,
       strftime(publish_date, '%Y/%m/%d %H:%M:%S') AS publish_date, coalesce(ids, []) AS lot_ids,
       gross AS lot_gross_total,
       (SELECT count(*) FROM customer_details c WHERE c.posting_id = t.posting_id) AS customer_details,
       (SELECT count(*) FROM attachments c WHERE c.posting_id = t.posting_id) AS attachments,
       coalesce(len(COLUMNS('^(cpvs|custom_tags|tender_criteria|funding_agencies|performance_(country|state))$')), 0),
       (SELECT count(*) FROM award_details c JOIN lot_details USING (lot_id, posting_id)
        WHERE c.posting_id = t.posting_id) AS award_details,
       coalesce(codes, 0)::INT AS lot_cpvs, coalesce(criteria, 0)::INT AS lot_criteria
FROM exportable_notices t LEFT JOIN lots USING (posting_id)
WHERE script_name IS NOT NULL AND update_date::DATE BETWEEN '2024-04-25' AND '2024-05-31'
