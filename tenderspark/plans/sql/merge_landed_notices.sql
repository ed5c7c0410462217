-- All columns but the id, which is new for an inserted notice.
WITH stored AS (
    SELECT *, (script_name, notice_no, notice_type, notice_url) AS identity,
           posting_id = max(posting_id) OVER (PARTITION BY script_name, notice_no, notice_type, notice_url) AS is_target
    FROM tender
), landed AS (
    SELECT *, (script_name, notice_no, notice_type, notice_url) AS identity FROM valid_records WHERE is_latest
)
SELECT posting_id AS stored_id, s.script_name, s.notice_no, s.notice_type, s.notice_url,
       coalesce(l.local_title, s.local_title) AS local_title, coalesce(l.publish_date, s.publish_date) AS publish_date,
       coalesce(modified, s.update_date) AS update_date, IF(modified IS NULL, 'kept', 'updated') AS action
FROM stored s
LEFT JOIN landed l
       ON l.identity IS NOT DISTINCT FROM s.identity AND is_target AND coalesce(s.update_date < modified, true)
UNION ALL
SELECT NULL, script_name, notice_no, notice_type, notice_url, local_title, publish_date, modified, 'inserted'
FROM landed l ANTI JOIN stored s ON l.identity IS NOT DISTINCT FROM s.identity
