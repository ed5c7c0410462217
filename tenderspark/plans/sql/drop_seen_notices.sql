WITH earliest AS (
    SELECT row_id, script_name, u.notice_no, u.notice_url, profile.notice_type
    FROM profiled_rows JOIN derive_urls u USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY script_name, u.notice_no, u.notice_url ORDER BY crawled_at, row_id) = 1
)
SELECT *, sha256(json_merge_patch('{}', to_json(struct_pack(script_name, notice_no, notice_type, notice_url)))::VARCHAR)
              AS identifier
FROM earliest e
WHERE NOT EXISTS (
    SELECT 1 FROM tender t
    WHERE t.script_name = e.script_name
      AND nullif(trim(t.notice_no, $space), '') IS NOT DISTINCT FROM e.notice_no
      AND t.notice_url IS NOT DISTINCT FROM e.notice_url
      AND t.notice_type IS NOT DISTINCT FROM e.notice_type
)
