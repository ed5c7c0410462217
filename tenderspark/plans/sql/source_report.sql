WITH registry AS (
    SELECT report_date, internal_code AS script_name, appsource_dataid, value AS status_name
    FROM report_days, app_sources JOIN lookup_values ON name = 'status' AND key = status::VARCHAR
    WHERE internal_code <> 'NULL::character varying'
), activity AS (
    SELECT update_date::DATE AS report_date, script_name, count(*) FILTER (is_published) AS yes,
           count(*) FILTER (NOT is_published) AS not_yet
    FROM tender GROUP BY ALL
)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY yes IS NULL, script_name NULLS LAST, appsource_dataid)::INT
           AS line_no,
       script_name, appsource_dataid, coalesce(status_name, 'None') AS status_name, coalesce(yes, 0) AS published,
       coalesce(not_yet, 0) AS pending, day_total
FROM registry FULL JOIN activity USING (report_date, script_name) JOIN report_days USING (report_date)
