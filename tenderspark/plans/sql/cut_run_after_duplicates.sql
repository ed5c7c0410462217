SELECT row_id, run_id, is_seen, sum(is_seen::INT) OVER (PARTITION BY run_id ORDER BY row_id)::INT AS seen_so_far
FROM (SELECT *, row_id NOT IN (SELECT row_id FROM drop_seen_notices) AS is_seen FROM profiled_rows)
QUALIFY seen_so_far < 4
