WITH labelled AS (
    SELECT *, regexp_extract_all(regexp_extract(contact_text, 'Contact:(.*)', 1), '\d+') AS runs,
           [nullif(trim(regexp_extract(contact_text, label || '(.*)', 1), $space), '')
            FOR label IN ['Street:', 'Postcode:', 'City:']] AS address
    FROM profiled_rows
)
SELECT row_id,
       nullif(regexp_extract(contact_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'), '') AS org_email,
       coalesce([run FOR run IN runs IF length(run) = 9][1],
                IF(length(array_to_string(runs, '')) >= 9, array_to_string(runs, ''), NULL)) AS org_phone,
       nullif(concat_ws(', ', address[1], address[2], address[3]), '') AS org_address,
       nullif(trim(regexp_extract(contact_text, 'Tax ID:(.*)', 1).replace('RO', ''), $space), '') AS company_id
FROM labelled
