-- Each scraped row once, with its source's profile and its threshold.
SELECT r.*, p AS profile, coalesce(p.backfill_from, r.crawled_at::DATE - 1)::TIMESTAMP AS threshold
FROM (SELECT DISTINCT ON (row_id) * FROM listing_rows) r
LEFT JOIN source_profiles p ON p.internal_code = r.script_name
