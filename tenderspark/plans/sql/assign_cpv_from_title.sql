SELECT row_id, value AS cpv_code, list(DISTINCT word ORDER BY word) AS keywords
FROM (
    SELECT row_id, lower(unnest(regexp_extract_all(concat(title, ' ', category), '\pL+'))) AS word FROM profiled_rows
) JOIN lookup_entries ON name = 'cpv_keyword' AND key = word
WHERE lower(value) NOT IN (SELECT key FROM lookup_entries WHERE name = 'cpv_blocked')
GROUP BY ALL
