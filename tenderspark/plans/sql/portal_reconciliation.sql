WITH sightings AS (
    SELECT script_name, 'listed' AS stage FROM profiled_rows
    UNION ALL SELECT script_name, 'landed' FROM valid_records
    UNION ALL SELECT script_name, 'stored' FROM tender
    UNION ALL SELECT script_name, 'exportable' FROM exportable_notices
    UNION ALL SELECT script_name, 'audited' FROM import_audit_files
              WHERE notice_no IS NOT NULL AND publish_date >= '2024-04-26'
    UNION ALL SELECT portal, 'missing' FROM find_missing_notices
)
SELECT lower(array_to_string(split(script_name, '_')[:2], '_')) AS portal,
       count(*) FILTER (stage = 'listed') AS listed, count(*) FILTER (stage = 'landed') AS landed,
       count(*) FILTER (stage = 'stored') AS stored, count(*) FILTER (stage = 'exportable') AS exportable,
       count(*) FILTER (stage = 'audited') AS audited, count(*) FILTER (stage = 'missing') AS missing,
       (audited - missing) / nullif(audited, 0) AS coverage
FROM sightings WHERE script_name IS NOT NULL GROUP BY 1
