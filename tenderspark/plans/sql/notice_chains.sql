WITH RECURSIVE parents AS (
    SELECT c.posting_id, min(p.posting_id) AS parent_id
    FROM numbered_notices c
    LEFT JOIN numbered_notices p
           ON p.portal = c.portal AND p.own_number = c.related_number AND p.posting_id < c.posting_id
    GROUP BY ALL
), descent AS (
    SELECT *, posting_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, d.root_id, d.depth + 1 FROM parents p JOIN descent d ON p.parent_id = d.posting_id
)
SELECT *, count(*) OVER family AS family_size, max(posting_id) OVER family AS latest_id
FROM descent WINDOW family AS (PARTITION BY root_id)
