SELECT row_id, generate_subscripts(codes, 1)::INT AS position, unnest(codes) AS cpv_code
FROM (
    SELECT row_id, [run FOR run IN regexp_extract_all(cpv_text, '\d+') IF length(run) = 8] AS codes FROM profiled_rows
)
