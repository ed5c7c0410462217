-- The time that a source's formats find in each date text of its scraped rows and listing pages.
-- Letters are spelled as ranges of Latin ones, because a pattern with \pL is slow to compile for every row.
WITH texts AS (
    SELECT script_name, unnest([published_text, deadline_text, opening_text]) AS text FROM listing_rows
    UNION
    SELECT script_name, unnest(cells) FROM extract_listing_rows
), formats AS (
    SELECT internal_code AS script_name, unnest(date_formats) AS format, generate_subscripts(date_formats, 1) AS place
    FROM source_profiles
), patterns AS (
    SELECT *, regexp_extract_all(format, '%[dmHIMSyYBp]') AS directives,
           IF(starts_with(format, '%B'), '(?s)^.*?[^0-9A-Za-zÀ-ž]', '(?s)^.*?[^0-9]')
           || regexp_replace(format, '[.+*?()|^$\[\]{}\\]', '\\\0', 'g')
                .regexp_replace('%[dmHI]', '([0-9]{1,2})', 'g').regexp_replace('%[MSy]', '([0-9]{2})', 'g')
                .replace('%Y', '([0-9]{4})').replace('%B', '([A-Za-zÀ-ž]+)').replace('%p', '([AaPp][Mm])')
           || '[^0-9].*()()()()' AS pattern
    FROM formats
), rewritten AS MATERIALIZED (
    SELECT script_name, text, place, directives,
           regexp_replace(' ' || text || ' ', '([0-9])(st|nd|rd|th|er)', '\1', 'g')
               .regexp_replace(pattern, '\1;\2;\3;\4;\5;\6;\7;found').split(';') AS parts
    FROM texts JOIN patterns USING (script_name)
), fields AS (
    SELECT script_name, text, place,
           parts[list_position(directives, '%y')]::INT AS short_year,
           coalesce(parts[list_position(directives, '%Y')]::INT, short_year + IF(short_year >= 69, 1900, 2000)) AS yr,
           coalesce(parts[list_position(directives, '%m')]::INT, try_cast(months.value AS INT)) AS mon,
           parts[list_position(directives, '%d')]::INT AS dy,
           parts[list_position(directives, '%I')]::INT AS clock_hour,
           CASE WHEN clock_hour IS NULL THEN coalesce(parts[list_position(directives, '%H')]::INT, 0)
                WHEN clock_hour BETWEEN 1 AND 12
                THEN clock_hour % 12 + IF(lower(parts[list_position(directives, '%p')]) = 'pm', 12, 0) END AS hr,
           coalesce(parts[list_position(directives, '%M')]::INT, 0) AS mins,
           coalesce(parts[list_position(directives, '%S')]::INT, 0) AS secs
    FROM (SELECT * REPLACE (IF(parts[-1] = 'found', parts, NULL) AS parts) FROM rewritten)
    LEFT JOIN lookup_values months
           ON months.name = 'month' AND months.key = lower(parts[list_position(directives, '%B')])
)
SELECT script_name, text, arg_min(try(make_timestamp(yr, mon, dy, hr, mins, secs)), place) AS found_time
FROM fields
WHERE yr BETWEEN 1900 AND 2099 AND hr < 24 AND mins < 60 AND secs < 60
GROUP BY ALL
