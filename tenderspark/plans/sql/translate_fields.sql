SELECT row_id, main_language,
       max(coalesce(english, text)) FILTER (field = 'title') AS notice_title,
       max(coalesce(english, text)) FILTER (field = 'procedure') AS procedure_english,
       count(*) FILTER (is_miss)::INT AS misses
FROM translated_texts GROUP BY ALL
