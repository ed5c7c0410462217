SELECT row_id, r.script_name, u.notice_no, u.notice_url, a.local_title, a.main_language, a.buyer_name,
       k.notice_type, k.contract_type, m.type_of_procedure,
       IF(profile.calendar = 'hijri', h.publish_day::TIMESTAMP, d.publish_date) AS publish_date,
       IF(profile.calendar = 'hijri', h.deadline_day::TIMESTAMP, e.notice_deadline) AS notice_deadline,
       b.currency, b.netbudgetlc, b.grossbudgetlc, c.org_email,
       coalesce((SELECT list(cpv_code ORDER BY position) FROM extract_cpv_codes x
                 WHERE x.row_id = r.row_id), []) AS cpvs,
       coalesce((SELECT list(x.country ORDER BY position) FROM explode_countries x
                 WHERE x.row_id = r.row_id AND x.country IS NOT NULL), []) AS countries,
       (SELECT count(*) FROM split_lots x WHERE x.row_id = r.row_id)::INT AS lots,
       (SELECT count(*) FROM extract_criteria x WHERE x.row_id = r.row_id)::INT AS criteria,
       (SELECT count(*) FROM normalize_attachments x WHERE x.row_id = r.row_id)::INT AS attachments
FROM profiled_rows r
JOIN classify_by_keywords k USING (row_id)
JOIN derive_urls u USING (row_id)
JOIN apply_source_defaults a USING (row_id)
JOIN map_lookup_values m USING (row_id)
JOIN normalize_dates d USING (row_id)
JOIN derive_deadlines e USING (row_id)
JOIN assign_budgets b USING (row_id)
JOIN extract_contacts c USING (row_id)
LEFT JOIN convert_hijri_dates h USING (row_id)
