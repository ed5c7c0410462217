WITH lots AS (
    SELECT row_id, generate_subscripts(lot_refs, 1) AS place, trim(unnest(lot_refs), $space) AS lot_ref
    FROM profiled_rows
), blocks AS (
    SELECT row_id, generate_subscripts(award_blocks, 1) AS place, unnest(award_blocks) AS block FROM profiled_rows
)
SELECT l.row_id, l.place::INT AS lot_position, coalesce(b.place, 0)::INT AS block_position, lot_ref,
       nullif(trim(regexp_extract(block, 'Winner:(.*)', 1), $space), '') AS bidder_name
FROM lots l
LEFT JOIN blocks b
       ON b.row_id = l.row_id AND regexp_matches(replace(block, lot_ref, chr(1)), '(^|[^\pL0-9])\x01($|[^\pL0-9])')
WHERE lot_ref <> ''
