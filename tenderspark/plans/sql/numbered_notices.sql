-- Each stored notice with its portal, its own number and the number it points to.
SELECT *, split(lower(script_name), '_')[:2] AS portal, nullif(trim(notice_no, $space), '') AS own_number,
       nullif(trim(related_tender_id, $space), '') AS related_number
FROM tender
