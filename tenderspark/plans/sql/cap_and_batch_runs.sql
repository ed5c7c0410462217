WITH accepted AS (
    SELECT row_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_id)::INT AS notice_index,
           (notice_index + 49) // 50 AS batch_no
    FROM profiled_rows JOIN filter_recent_rows USING (row_id)
    QUALIFY notice_index <= 2000
)
SELECT *, count(*) OVER (PARTITION BY run_id, batch_no)::INT AS batch_size FROM accepted
