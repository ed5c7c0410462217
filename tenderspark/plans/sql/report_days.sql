-- Each day on which a notice changed, with its published notices.
SELECT update_date::DATE AS report_date, count(*) FILTER (is_published) AS day_total
FROM tender WHERE update_date IS NOT NULL GROUP BY ALL
