WITH entries AS (
    SELECT posting_id, lot_id, generate_subscripts(lot_cpvs, 1) AS place,
           trim(unnest(lot_cpvs).lot_cpv_code, $space) AS code
    FROM lot_details
), codes AS (
    SELECT posting_id, string_agg(code, ',' ORDER BY lot_id, place) AS joined, list(DISTINCT code ORDER BY code) AS once
    FROM entries WHERE code <> '' GROUP BY ALL
), phones AS (
    SELECT posting_id, string_agg(nullif(trim(org_phone, $space), ''), ',' ORDER BY address_id) AS buyer_phones
    FROM customer_details GROUP BY ALL
)
SELECT posting_id, joined AS lot_codes_joined, coalesce(once, []) AS lot_code_set, buyer_phones
FROM tender LEFT JOIN codes USING (posting_id) LEFT JOIN phones USING (posting_id)
