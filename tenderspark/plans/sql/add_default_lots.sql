WITH kept AS (
    SELECT *, coalesce(trim(lot_title, $space) <> '', false) AS is_titled FROM lot_details
    WHERE is_titled OR lot_id IN (SELECT lot_id FROM award_details)
)
SELECT posting_id, row_number() OVER (PARTITION BY posting_id ORDER BY lot_id)::INT AS lot_number, lot_id,
       IF(is_titled, lot_title, local_title) AS lot_title,
       IF(lot_id IS NULL, local_description, lot_description) AS lot_description,
       IF(lot_id IS NULL, t.contract_duration, l.contract_duration) AS contract_duration,
       coalesce(contract_type, notice_contract_type) AS contract_type,
       coalesce([trim(code, $space)
                 FOR code IN IF(lot_id IS NULL, [c.cpv_code FOR c IN cpvs], [c.lot_cpv_code FOR c IN lot_cpvs])
                 IF trim(code, $space) <> ''], []) AS cpv_codes,
       is_titled IS NOT TRUE AS is_default,
       lot_is_canceled IS TRUE OR tender_is_canceled IS TRUE AS is_canceled
FROM tender t LEFT JOIN kept l USING (posting_id)
