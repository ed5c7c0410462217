WITH lot_codes AS (
    SELECT posting_id, count(*) AS lots, flatten(list([c.lot_cpv_code FOR c IN lot_cpvs] ORDER BY lot_id)) AS codes
    FROM lot_details GROUP BY posting_id
)
SELECT posting_id AS notice_id, IF(update_date <= '2024-05-10', 1, 2) AS run_no, script_name AS notice_source,
       ((499 + row_number() OVER (PARTITION BY run_no, script_name ORDER BY posting_id)) // 500)::INT AS file_no,
       coalesce(['pn', 'gpn', 'pp', 'spn', 'rei', 'ppn', 'ca', 'rfc', 'anc', 'prj', 'vc', 'grn', 'acq', 'mrg', 'rpt',
                 'amd'][greatest(notice_type, 0)], 'others') AS notice_type,
       CASE procurement_method WHEN 0 THEN 'National Competitive Bidding(NCB)'
                               WHEN 1 THEN 'International Competitive Bidding (ICB)'
                               WHEN 2 THEN 'Other' END AS procurement_method,
       nullif(trim(notice_title, $space), '') AS notice_title,
       nullif(trim(performance_country[1], $space), '') AS performance_country,
       nullif(trim(performance_state[1], $space), '') AS city,
       coalesce([trim(code, $space) FOR code IN list_concat([c.cpv_code FOR c IN cpvs], codes)
                 IF trim(code, $space) <> ''], []) AS cpv_codes,
       (SELECT count(*) FROM attachments c WHERE c.posting_id = t.posting_id)::INT AS documents,
       coalesce(len(funding_agencies), 0)::INT AS fundings,
       (SELECT count(*) FROM award_details c WHERE c.posting_id = t.posting_id)::INT AS awards,
       (SELECT count(*) FROM customer_details c WHERE c.posting_id = t.posting_id)::INT AS contacts,
       coalesce(lots, 0)::INT AS lots
FROM exportable_notices t LEFT JOIN lot_codes USING (posting_id)
WHERE script_name IS NOT NULL AND update_date <= '2024-06-01'
