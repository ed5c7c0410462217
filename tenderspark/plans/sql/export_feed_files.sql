-- All columns but the document's text.
SELECT identifier, country, sourceName,
       (499 + row_number() OVER (PARTITION BY sourceName ORDER BY identifier::BIGINT, country NULLS FIRST)) // 500
           AS file_no,
       IF(lots IS NULL, 47, 35) AS key_count, coalesce(len(lots), 0) AS lot_count
FROM export_json_feed
