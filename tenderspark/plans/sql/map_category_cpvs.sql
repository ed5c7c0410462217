WITH pieces AS (
    SELECT row_id, trim(unnest(split(value, '#')), $space) AS cpv_code,
           generate_subscripts(split(value, '#'), 1) AS place
    FROM profiled_rows JOIN lookup_values ON name = 'category_cpv' AND key = lower(trim(category, $space))
)
SELECT row_id, cpv_code, row_number() OVER (PARTITION BY row_id ORDER BY min(place))::INT AS position
FROM pieces WHERE cpv_code <> '' GROUP BY row_id, cpv_code
