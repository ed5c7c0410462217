WITH named AS (
    SELECT *, nullif(regexp_extract(file_name, '(?s)^([^_]+_[^_].*)_\d{4}(-\d\d){5}\.json$', 1), '') AS source_name
    FROM inbox_files WHERE folder = 'notices'
), routed AS (
    SELECT file_id, source_name,
           CASE WHEN source_name IS NULL THEN 'rejected'
                WHEN split_part(source_name, '_', 1) = 'eu' THEN 'skipped'
                WHEN contains(source_name, 'archive') THEN 'archive'
                WHEN is_live THEN 'live' ELSE 'staging' END AS tier,
           split(source_name, '_')[1] || '/' || split(source_name, '_')[2] || '/' || modified::DATE AS route
    FROM named LEFT JOIN source_profiles ON internal_code = source_name
)
SELECT file_id, source_name, tier, nullif(tier, 'skipped') || '/' || route AS feed_folder, route AS partner_folder
FROM routed
