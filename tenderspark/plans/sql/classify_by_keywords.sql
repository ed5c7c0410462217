WITH typed AS (
    SELECT row_id, coalesce(try_cast(rules.notice_type AS BIGINT), profile.notice_type) AS notice_type,
           contract_type, funder, method, type_text
    FROM profiled_rows JOIN rule_results rules USING (row_id)
    WHERE rules.notice_type IS DISTINCT FROM 'drop'
)
SELECT row_id, notice_type,
       CASE notice_type WHEN 16 THEN 'amd' WHEN 7 THEN 'ca' WHEN 3 THEN 'pp' ELSE 'spn' END AS source_suffix,
       contract_type, try_cast(funder AS BIGINT) AS funding_agency,
       coalesce(try_cast(method AS BIGINT), 2) AS procurement_method,
       coalesce(type_text ILIKE '%cancelled%', false) AS is_canceled
FROM typed
