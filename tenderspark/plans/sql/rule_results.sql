-- The value that each rule list gives for the text it applies to.
SELECT r.row_id,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'notice_type') AS notice_type,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'contract_type') AS contract_type,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'funder') AS funder,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'method') AS method,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'currency') AS currency,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'magnitude') AS magnitude,
       arg_min(e.value, e.entry_id) FILTER (e.name = 'net_wording') AS net_wording
FROM profiled_rows r
LEFT JOIN (
    SELECT * FROM lookup_entries
    WHERE name IN ('notice_type', 'contract_type', 'funder', 'method', 'currency', 'magnitude', 'net_wording')
) e ON contains(lower(CASE WHEN e.name IN ('notice_type', 'contract_type', 'funder') THEN r.type_text
                           WHEN e.name = 'method' THEN r.procedure_text
                           ELSE r.amount_text END), e.key)
GROUP BY r.row_id
