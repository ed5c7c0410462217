WITH offered AS (
    SELECT row_id, cpv_code, 'stated' AS origin, [1, position] AS place FROM extract_cpv_codes
    UNION ALL
    SELECT row_id, cpv_code, 'category', [2, position] FROM map_category_cpvs
    UNION ALL
    SELECT row_id, cpv_code, 'keyword', [3] FROM assign_cpv_from_title ANTI JOIN map_category_cpvs USING (row_id)
), firsts AS (
    SELECT row_id, cpv_code, arg_min(origin, place) AS origin, min(place) AS place FROM offered GROUP BY ALL
), listed AS (
    SELECT row_id, list(cpv_code ORDER BY place, cpv_code) AS codes, list(origin ORDER BY place, cpv_code) AS origins,
           string_agg(cpv_code, ',' ORDER BY place) FILTER (origin <> 'keyword') AS cpv_at_source
    FROM firsts GROUP BY ALL
)
SELECT row_id, script_name, coalesce(codes, []) AS cpvs, coalesce(origins, []) AS origins, cpv_at_source,
       IF(cpv_at_source IS NULL, NULL, 'CPV') AS class_at_source
FROM normalize_source_rows LEFT JOIN listed USING (row_id)
