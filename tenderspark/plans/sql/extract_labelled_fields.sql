WITH pages AS (
    SELECT page_id, regexp_extract_all(html, '(?is)' || array_to_string(
               ['<' || tag || '(\s[^>]*)?>.*?</' || tag || '>' FOR tag IN ['th', 'td', 'dt', 'dd']], '|')) AS found
    FROM portal_pages WHERE kind = 'detail'
), cells AS (
    SELECT page_id, generate_subscripts(found, 1) AS place,
           regexp_replace(unnest(found), '<[^>]*>', ' ', 'g')
               .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
               .replace('&nbsp;', ' ').replace('&amp;', '&')
               .regexp_replace('[ \t\r\n\x{A0}]+', ' ', 'g').trim(' ') AS text
    FROM pages
), followed AS (
    SELECT *, nullif(lead(text) OVER (PARTITION BY page_id ORDER BY place), '') AS next_text FROM cells
)
SELECT page_id, value AS field_name, first(next_text ORDER BY place) AS field_value
FROM followed JOIN lookup_values ON name = 'page_label' AND contains(lower(text), key)
GROUP BY ALL
