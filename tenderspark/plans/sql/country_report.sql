WITH names AS (
    SELECT exact_key AS country, arg_min(value, entry_id) AS country_name
    FROM lookup_entries WHERE name = 'country_name' GROUP BY ALL
), pairs AS (
    SELECT update_date::DATE AS report_date, org_country AS country, notice_type
    FROM tender LEFT JOIN customer_details USING (posting_id) WHERE is_published
    UNION ALL
    SELECT report_date, country, NULL FROM report_days, names
)
SELECT report_date, country, coalesce(country_name, 'None') AS country_name,
       count(*) FILTER (notice_type <> 7) AS tender_count, count(*) FILTER (notice_type = 7) AS award_count, day_total
FROM pairs JOIN report_days USING (report_date) LEFT JOIN names USING (country)
GROUP BY ALL
