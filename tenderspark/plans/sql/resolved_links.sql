-- The URL that each link of a source leads to.
WITH links AS (
    SELECT script_name, trim(link, $space) AS link FROM listing_rows
    UNION SELECT script_name, link FROM extract_listing_rows
    UNION SELECT script_name, link FROM detail_anchors
)
SELECT script_name, link,
       CASE WHEN link = '' OR starts_with(link, '#') THEN NULL
            WHEN starts_with(link, 'http://') OR starts_with(link, 'https://') THEN link
            WHEN starts_with(link, 'javascript:')
            THEN replace(url_template, '{id}', IF(len(split(link, '''')) > 2, split(link, '''')[2], NULL))
            ELSE base_url || '/' || ltrim(link, '/') END AS resolved
FROM links LEFT JOIN source_profiles ON internal_code = script_name
