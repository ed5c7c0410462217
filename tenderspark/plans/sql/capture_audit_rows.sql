SELECT page_id, position, script_name, notice_no, notice_type, local_title, publish_date, notice_deadline, notice_url,
       fetched_at AS crawled_at
FROM listed_notices
WHERE publish_date IS NULL OR publish_date < threshold
