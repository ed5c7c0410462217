WITH checked AS (
    SELECT identifier::BIGINT AS posting_id,
           [IF(regexp_full_match(country, '[A-Z]{2}'), NULL, 'country'),
            IF(currency IS NULL OR regexp_full_match(currency, '[A-Z]{3}'), NULL, 'currency'),
            IF(trim(localTitle, $space) <> '', NULL, 'localTitle'),
            IF(regexp_matches(tenderURL, '^https?://'), NULL, 'tenderURL'),
            IF(trim(title, $space) <> '', NULL, 'title')] AS broken
    FROM export_json_feed
)
SELECT posting_id, IF(max(list_count(broken)) > 0, false, is_published) AS is_published,
       count(broken)::INT AS documents, count(*) FILTER (list_count(broken) > 0)::INT AS invalid_documents,
       concat_ws(',', max(broken[1]), max(broken[2]), max(broken[3]), max(broken[4]), max(broken[5])) AS errors
FROM tender LEFT JOIN checked USING (posting_id)
GROUP BY posting_id, is_published
