WITH fields AS (
    SELECT 'notice_title' AS field_name, posting_id::VARCHAR AS row_key, main_language, local_title AS local,
           notice_title AS stored
    FROM tender
    UNION ALL
    SELECT 'notice_summary_english', posting_id::VARCHAR, main_language,
           IF(trim(local_description, $space) <> '', local_description, local_title), notice_summary_english
    FROM tender
    UNION ALL
    SELECT 'lot_title_english', lot_id, main_language, lot_title, lot_title_english
    FROM lot_details LEFT JOIN tender USING (posting_id)
), judged AS (
    SELECT *, nullif(trim(local, $space), '') AS source_text,
           CASE WHEN trim(stored, $space) NOT IN ('', coalesce(source_text, '')) THEN 'kept'
                WHEN source_text IS NULL THEN 'empty'
                WHEN coalesce(main_language, 'EN') = 'EN' THEN 'copied'
                WHEN value IS NOT NULL THEN 'translated' ELSE 'missed' END AS status
    FROM fields LEFT JOIN lookup_values ON name = 'translate_' || main_language AND key = lower(trim(local, $space))
)
SELECT field_name, row_key, main_language, source_text,
       CASE WHEN status = 'kept' THEN stored WHEN status = 'translated' THEN value
            WHEN status = 'copied' OR field_name = 'notice_title' THEN source_text END AS english,
       status,
       IF(status = 'missed', count(*) OVER (PARTITION BY status, main_language, source_text), 0) AS occurrences
FROM judged
