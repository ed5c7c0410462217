SELECT main_language, text AS source_text, count(*) AS occurrences, count(DISTINCT script_name) AS sources,
       min(crawled_at) AS first_seen
FROM translated_texts WHERE is_miss GROUP BY ALL
