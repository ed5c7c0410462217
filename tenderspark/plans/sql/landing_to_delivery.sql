WITH judged AS (
    SELECT script_name, is_latest,
           is_latest AND (record->>'notice_text') IS NOT NULL AND (record->>'notice_title') IS NOT NULL AS is_exported,
           [[buyer->>'org_country'] FOR buyer IN json_extract(record, '$.customer_details[*]')
                IF json_type(buyer) = 'OBJECT'] AS lands,
           len([lot FOR lot IN json_extract(record, '$.lot_details[*]')
                IF json_type(lot) = 'OBJECT']) AS lots,
           len([won FOR won IN json_extract(record, '$.lot_details[*].award_details[*]')
                IF json_type(won) = 'OBJECT']) AS awards
    FROM valid_records
), totals AS (
    SELECT script_name, count(*) AS records, count(*) FILTER (is_latest) AS notices,
           sum(IF(is_exported, greatest(list_unique(lands), 1), 0))::BIGINT AS documents,
           sum(IF(is_exported, lots, 0))::BIGINT AS lots, sum(IF(is_exported, awards, 0))::BIGINT AS awards
    FROM judged GROUP BY ALL
)
SELECT script_name,
       CASE WHEN NOT regexp_matches(script_name, '^[^_]+_[^_]') THEN 'rejected'
            WHEN starts_with(script_name, 'eu_') THEN 'skipped'
            WHEN contains(script_name, 'archive') THEN 'archive'
            WHEN is_live THEN 'live' ELSE 'staging' END AS tier,
       records, notices, documents, (documents + 499) // 500 AS files, lots, awards
FROM totals LEFT JOIN source_profiles ON internal_code = script_name
