-- The counts that approx_source_coverage estimates.
WITH names AS (
    SELECT posting_id, 'notice' AS kind, identifier AS name FROM tender
    UNION ALL SELECT posting_id, 'buyer', org_name FROM customer_details
    UNION ALL SELECT posting_id, 'winner', bidder_name FROM award_details
), published AS (
    SELECT script_name AS source, kind, nullif(lower(trim(name, $space)), '') AS value
    FROM names JOIN tender USING (posting_id) WHERE is_published AND script_name IS NOT NULL
)
SELECT IF(source IS NULL, 'all', 'source') AS scope, coalesce(source, '') AS script_name,
       count(*) FILTER (kind = 'notice') AS stored,
       count(DISTINCT value) FILTER (kind = 'notice') AS distinct_notices,
       count(DISTINCT value) FILTER (kind = 'buyer') AS distinct_buyers,
       count(DISTINCT value) FILTER (kind = 'winner') AS distinct_winners
FROM published GROUP BY ROLLUP (source)
