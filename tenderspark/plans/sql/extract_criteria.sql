WITH pairs AS (
    SELECT row_id, profile.weight_rounding,
           IF(trim(criteria_text, $space) <> '',
              [regexp_extract(piece, '(?s)(.*):(.*)', ['title', 'weight']) FOR piece IN split(criteria_text, '%')],
              [{'title': pair[1], 'weight': pair[2]} FOR pair IN list_zip(criteria_titles, criteria_weights)]) AS found
    FROM profiled_rows
), entries AS (
    SELECT row_id, weight_rounding, unnest(found) AS entry, generate_subscripts(found, 1) AS place FROM pairs
), weighed AS (
    SELECT row_id, place, trim(entry.title, $space) AS title,
           try_cast(regexp_extract(trim(entry.weight, $space), '^\d{1,9}([.,]\d+)?$').replace(',', '.') AS DOUBLE) AS w,
           IF(weight_rounding = 'up', ceil(w), floor(w))::BIGINT AS weight
    FROM entries
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY place)::INT AS position, title, weight,
       regexp_matches(lower(title), 'price|prix|economico') AS is_price_related
FROM weighed
WHERE title <> '' AND weight > 0
