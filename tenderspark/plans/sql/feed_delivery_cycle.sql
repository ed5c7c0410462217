WITH checked AS (
    SELECT identifier, d.country, sourceName, IF(stored.update_date <= '2024-05-10', 1, 2) AS run_no,
           concat_ws(',', IF(regexp_full_match(d.country, '[A-Z]{2}'), NULL, 'country'),
                     IF(d.currency IS NULL OR regexp_full_match(d.currency, '[A-Z]{3}'), NULL, 'currency'),
                     IF(trim(localTitle, $space) <> '', NULL, 'localTitle'),
                     IF(regexp_matches(tenderURL, '^https?://'), NULL, 'tenderURL'),
                     IF(trim(title, $space) <> '', NULL, 'title')) AS errors,
           CASE WHEN errors <> '' THEN 'invalid'
                WHEN starts_with(sourceName, 'eu_') OR NOT regexp_matches(sourceName, '^[^_]+_[^_]') THEN 'withheld'
                ELSE 'delivered' END AS status
    FROM feed_documents d WHERE stored.update_date <= '2024-06-01'
)
SELECT *,
       (499 + row_number() OVER (PARTITION BY run_no, sourceName ORDER BY identifier::BIGINT, country NULLS FIRST))
           // 500 AS file_no,
       IF(status = 'delivered',
          concat_ws('/', IF(contains(sourceName, 'archive'), 'archive', 'live'), split(sourceName, '_')[1],
                    split(sourceName, '_')[2], ['2024-05-10', '2024-06-01'][run_no]),
          NULL) AS feed_folder,
       bool_and(errors = '') OVER (PARTITION BY identifier) AS is_published
FROM checked
