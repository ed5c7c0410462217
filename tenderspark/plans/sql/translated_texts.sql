-- Each text of a scraped row that has an English field, with its stored translation.
SELECT r.*, value AS english, text IS NOT NULL AND coalesce(main_language, 'EN') <> 'EN' AND value IS NULL AS is_miss
FROM (
    SELECT row_id, script_name, crawled_at, profile.main_language, unnest(['title', 'procedure']) AS field,
           nullif(trim(unnest([title, procedure_text]), $space), '') AS text
    FROM profiled_rows
) r LEFT JOIN lookup_values ON name = 'translate_' || nullif(main_language, 'EN') AND key = lower(text)
