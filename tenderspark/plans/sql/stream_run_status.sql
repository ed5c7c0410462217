SELECT script_name, log_date, count(*) AS lines,
       CASE WHEN count(line_text) < count(*) THEN 'Log Not Found'
            WHEN bool_or(contains(line_text, 'No new record')) THEN 'No new record'
            WHEN bool_or(contains(line_text, 'Message:') OR contains(line_text, 'No such file')) THEN 'Error'
            WHEN bool_or(contains(line_text, 'Exception in next_page')) THEN 'Next page exception'
            WHEN bool_or(contains(line_text, 'Finished processing')) THEN 'Done'
            ELSE 'Not Completed' END AS log_status,
       coalesce(arg_max(stamp, line_id) FILTER (is_start), 'NA') AS start_time,
       coalesce(arg_max(stamp, line_id) FILTER (NOT is_start AND contains(line_text, 'Finished processing.')), 'NA')
           AS end_time
FROM (
    SELECT *, split_part(line_text, ',', 1) AS stamp,
           contains(line_text, 'INFO: Scraping from or greater than:') AS is_start
    FROM log_lines
) GROUP BY script_name, log_date
