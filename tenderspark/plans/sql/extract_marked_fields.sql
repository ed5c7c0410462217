WITH named AS (
    SELECT *, IF(contains(contact_text, 'Name:'), contact_text[instr(contact_text, 'Name:') + 5:], NULL) AS rest
    FROM profiled_rows
)
SELECT row_id,
       nullif(trim(split_part(rest, IF(contains(rest, 'Email:'), 'Email:', chr(10)), 1), $space), '') AS contact_person,
       upper(nullif(trim(regexp_extract(contact_text, 'City:(.*)', 1), $space), '').replace('ß', 'SS')) AS org_city,
       nullif(trim(regexp_extract(contact_text, '(?s)Postcode: (.*)', 1)[:5], $space), '') AS postal_code,
       nullif(trim(split_part(title, IF(contains(title, 'https'), 'https', 'www'), 1), $space), '') AS local_title
FROM named
