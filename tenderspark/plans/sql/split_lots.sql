WITH sections AS (
    SELECT *, split(lots_text, [m FOR m IN ['Lot no', 'Lot n°', 'Item #'] IF contains(lots_text, m)][1])[2:] AS pieces
    FROM profiled_rows
), pieces AS (
    SELECT row_id, title, profile.decimal_mark, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM sections
), labelled AS (
    SELECT *, [nullif(trim(regexp_extract(piece, pattern, 1), $space), '')
               FOR pattern IN ['^([^:\n]*)', '^[^:\n]*:(.*)', 'Quantity:(.*)', 'Winner:(.*)', 'Awarded:(.*)',
                               'Value:(.*)']] AS found
    FROM pieces
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY place)::INT AS lot_number,
       found[1] AS lot_actual_number,
       coalesce(found[2], nullif(trim(title, $space), '')) AS lot_title,
       try_cast(regexp_extract(found[3], '^\d+(\.\d+)?') AS DOUBLE) AS lot_quantity,
       found[4] AS bidder_name,
       try_strptime(regexp_extract(found[5], '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS award_date,
       list_max([try_cast(regexp_replace(n, IF(decimal_mark = ',', '[^0-9,]', '[^0-9.]'), '', 'g')
                              .replace(',', '.') AS DOUBLE)
                 FOR n IN regexp_extract_all(found[6], '\d+(?:[., \x{A0}]\d+)*(?: ?%)?')
                 IF NOT ends_with(n, '%')]) AS award_value
FROM labelled
WHERE found[2] IS NOT NULL OR found[4] IS NOT NULL
