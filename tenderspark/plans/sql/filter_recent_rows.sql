SELECT row_id, publish_date, threshold, deadline_date IS NULL OR deadline_date >= threshold AS is_open
FROM profiled_rows JOIN normalize_dates USING (row_id)
WHERE publish_date IS NULL OR publish_date >= threshold
