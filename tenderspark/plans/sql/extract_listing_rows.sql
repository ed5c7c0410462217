WITH pages AS (
    SELECT *,
           regexp_extract_all(html, '(?is)<tr(\s[^>]*)?>.*?</tr>|<li\s[^>]*class=["'']card["''][^>]*>.*?</li>') AS found
    FROM portal_pages WHERE kind = 'listing'
), candidates AS (
    SELECT page_id, script_name, unnest(found) AS row_html, generate_subscripts(found, 1) AS place FROM pages
), parts AS (
    SELECT *, row_html ILIKE '<li%' AS is_card,
           IF(is_card, regexp_extract_all(row_html, '(?is)<span(\s[^>]*)?>.*?</span>'),
                       regexp_extract_all(row_html, '(?is)<td(\s[^>]*)?>.*?</td>')) AS raw_cells,
           regexp_extract(regexp_extract(row_html, '(?is)<a(\s[^>]*)?>'),
                          '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2] AS href
    FROM candidates
), decoded AS (
    SELECT *, [text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                   .replace('&nbsp;', chr(160)).replace('&amp;', '&')
               FOR text IN list_prepend(href, [regexp_replace(raw, '<[^>]*>', ' ', 'g') FOR raw IN raw_cells])] AS texts
    FROM parts WHERE is_card OR len(raw_cells) > 0
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS position, script_name,
       [trim(regexp_replace(text, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') FOR text IN texts[2:]] AS cells,
       nullif(trim(texts[1], $space), '') AS link, row_html
FROM decoded
