WITH named AS (
    SELECT *, [trim(piece, $space) FOR piece IN split(country_text, ',') IF trim(piece, $space) <> ''] AS given,
           IF(len(given) > 0, given, ['']) AS names
    FROM profiled_rows
)
SELECT row_id, position, coalesce(value, own_country) AS country, value IS NULL AS is_default
FROM (
    SELECT row_id, profile.country AS own_country, generate_subscripts(names, 1)::INT AS position,
           unnest(names) AS piece
    FROM named
) LEFT JOIN lookup_values ON name = 'country' AND key = lower(piece)
