-- The caption and link of each closed anchor on a detail page.
WITH pages AS (
    SELECT *, regexp_extract_all(html, '(?is)<a(\s[^>]*)?>.*?</a>') AS found FROM portal_pages WHERE kind = 'detail'
), anchors AS (
    SELECT page_id, script_name, generate_subscripts(found, 1) AS place, unnest(found) AS anchor FROM pages
), decoded AS (
    SELECT *, [text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                   .replace('&nbsp;', chr(160)).replace('&amp;', '&')
               FOR text IN [regexp_extract(anchor, '(?i)^[^>]*?\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2],
                            regexp_replace(anchor, '<[^>]*>', ' ', 'g')]] AS texts
    FROM anchors
)
SELECT page_id, script_name, place, trim(texts[1], $space) AS link,
       trim(regexp_replace(texts[2], '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS caption
FROM decoded
