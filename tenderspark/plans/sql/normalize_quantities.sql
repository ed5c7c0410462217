WITH parts AS (
    SELECT *, regexp_extract(quantity_text, '(?s)(\d+(?:[., \x{A0}]\d+)*)(.*)', ['number', 'rest']) AS found
    FROM profiled_rows
)
SELECT row_id,
       try_cast(regexp_replace(found.number, IF(profile.decimal_mark = ',', '[^0-9,]', '[^0-9.]'), '', 'g')
                    .replace(',', '.') AS DOUBLE) AS quantity,
       IF(quantity IS NULL, NULL, nullif(trim(found.rest, $space), '')) AS quantity_uom,
       nullif(trim(duration_number, $space), '')
           || coalesce(' ' || nullif(trim(duration_unit, $space), ''), '') AS contract_duration
FROM parts
