SELECT row_id, run_id, row_number() OVER run::INT AS position, publish_date
FROM profiled_rows JOIN normalize_dates USING (row_id)
WINDOW run AS (PARTITION BY run_id ORDER BY row_id)
QUALIFY count(*) FILTER (publish_date < threshold) OVER run = 0
