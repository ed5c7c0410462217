SELECT row_id, profile.main_language, profile.currency, profile.country, profile.procurement_method,
       coalesce(nullif(trim(r.buyer_name, $space), ''), profile.buyer_name) AS buyer_name,
       IF(length(trim(title, $space)) >= 5, trim(title, $space), nullif(trim(notice_no, $space), '')) AS local_title,
       coalesce(d.publish_date, crawled_at::DATE::TIMESTAMP) AS publish_date,
       coalesce(e.notice_deadline, threshold) AS notice_deadline,
       d.publish_date IS NULL AS is_publish_assumed,
       e.notice_deadline IS NULL AS is_deadline_assumed
FROM profiled_rows r JOIN normalize_dates d USING (row_id) JOIN derive_deadlines e USING (row_id)
