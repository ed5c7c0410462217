WITH down AS (
    SELECT *, unnest(range(row_no, row_no + greatest(coalesce(row_span, 1), 1))) AS at_row FROM table_cells
), covered AS (
    SELECT *, unnest(range(col_no, col_no + greatest(coalesce(col_span, 1), 1))) AS at_col FROM down
), winners AS (
    SELECT *, (at_row, at_col) <> (row_no, col_no) AS is_filled FROM covered
    QUALIFY row_number() OVER (PARTITION BY doc_id, page_no, at_row, at_col ORDER BY is_filled, row_no, col_no) = 1
)
SELECT doc_id, page_no, at_row::INT AS row_no, at_col::INT AS col_no, cell_text, is_filled FROM winners
