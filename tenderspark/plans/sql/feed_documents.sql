-- The customer feed without its time window, and with what else the older feed needs of the stored notice.
WITH buyers AS (
    SELECT posting_id,
           list({'city': org_city, 'country': org_country, 'email': org_email, 'mainActivity': customer_main_activity,
                 'name': org_name, 'nuts': customer_nuts, 'phone': org_phone, 'postalCode': postal_code,
                 'street': org_address, 'typeOfAuthorityCode': type_of_authority_code} ORDER BY address_id) AS entries
    FROM customer_details GROUP BY ALL
), links AS (
    SELECT posting_id,
           list({'description': file_description, 'size': file_size, 'url': external_url} ORDER BY id) AS entries
    FROM attachments WHERE external_url IS NOT NULL AND file_description IS NOT NULL GROUP BY ALL
), awards AS (
    SELECT lot_id,
           list({'awardWinner': bidder_name, 'awardWinnerGroupName': winner_group_name,
                 'grossBudgetEuro': grossawardvalueeuro, 'netBudgetEuro': netawardvalueeuro,
                 'grossBudgetLC': grossawardvaluelc, 'netBudgetLC': netawardvaluelc, 'quantity': award_quantity,
                 'notes': notes} ORDER BY id) AS entries
    FROM award_details GROUP BY ALL
), nested_lots AS (
    SELECT posting_id,
           list({'actualNumber': lot_actual_number,
                 'awardCriteria': coalesce([{'title': c.lot_criteria_title, 'weight': c.lot_criteria_weight,
                                             'isPriceRelated': c.lot_is_price_related} FOR c IN lot_criteria], []),
                 'awardDetails': coalesce(awards.entries, []), 'cancellationDate': lot_cancellation_date::VARCHAR,
                 'contractDuration': contract_duration, 'contractEndDate': contract_end_date::VARCHAR,
                 'contractNumber': contract_number, 'contractStartDate': contract_start_date::VARCHAR,
                 'contractType': contract_type, 'description': lot_description, 'grossBudgetEuro': lot_grossbudget,
                 'grossBudgetLC': lot_grossbudget_lc, 'isCanceled': lot_is_canceled,
                 'lotAwardDate': lot_award_date::VARCHAR, 'lotCPVCodes': lot_cpv_at_source, 'lotNuts': lot_nuts,
                 'maxQuantity': lot_max_quantity, 'minQuantity': lot_min_quantity, 'netBudgetEuro': lot_netbudget,
                 'netBudgetLC': lot_netbudget_lc, 'number': lot_number, 'quantity': lot_quantity,
                 'quantityUOM': lot_quantity_uom, 'title': lot_title, 'vat': lot_vat} ORDER BY lot_id) AS entries
    FROM lot_details LEFT JOIN awards USING (lot_id) GROUP BY posting_id
)
SELECT additional_source_id AS additionalSourceId, additional_source_name AS additionalSourceName,
       additional_tender_url AS additionalTenderURL, coalesce(links.entries, []) AS attachments,
       coalesce([{'title': c.tender_criteria_title, 'weight': c.tender_criteria_weight,
                  'isPriceRelated': c.tender_is_price_related} FOR c IN tender_criteria], []) AS awardCriteria,
       tender_cancellation_date::VARCHAR AS cancellationDate, contract_duration AS contractDuration,
       tender_contract_end_date::VARCHAR AS contractEndDate, tender_contract_number AS contractNumber,
       tender_contract_start_date::VARCHAR AS contractStartDate, contract_type_actual AS contractType,
       org_country AS country, crawled_at::VARCHAR AS crawledAt, currency,
       coalesce([{'description': c.tender_custom_tag_description, 'value': c.tender_custom_tag_value,
                  'companyId': c.tender_custom_tag_company_id} FOR c IN custom_tags], []) AS customTags,
       coalesce(buyers.entries, []) AS customer, notice_summary_english AS description,
       dispatch_date::VARCHAR AS dispatchDate,
       CASE WHEN notice_type IN (2, 3) THEN 1 WHEN notice_type IN (4, 5, 6, 8) THEN 2
            WHEN notice_type = 7 THEN 3 WHEN notice_type = 16 THEN 4 ELSE 0 END AS documentType,
       document_type_description AS documentTypeDescription, grossbudgeteuro AS grossBudgetEuro,
       grossbudgetlc AS grossBudgetLC, notice_text AS htmlBody, posting_id::VARCHAR AS identifier,
       tender_is_canceled AS isCanceled, main_language AS language, local_description AS localDescription,
       local_title AS localTitle, tender_award_date::VARCHAR AS lotAwardDate,
       IF(is_lot_default, NULL, nested_lots.entries) AS lots, tender_max_quantity AS maxQuantity,
       tender_min_quantity AS minQuantity, netbudgeteuro AS netBudgetEuro, netbudgetlc AS netBudgetLC,
       publish_date::VARCHAR AS publicationDate,
       try_cast(regexp_extract(tender_quantity, '\d+([., \x{A0}]\d+)*')
                    .regexp_replace(IF(decimal_mark = ',', '[^0-9,]', '[^0-9.]'), '', 'g')
                    .replace(',', '.') AS DOUBLE) AS quantity,
       tender_quantity_uom AS quantityUOM, related_tender_id AS relatedTenderId, script_name AS sourceName,
       notice_deadline::VARCHAR AS submissionDeadline, cpv_at_source AS tenderCPVCodes,
       concat_ws('_', script_name, nullif(notice_no, ''), posting_id) AS tenderId, notice_url AS tenderURL,
       notice_title AS title, type_of_procedure AS typeOfProcedure, type_of_procedure_actual AS typeOfProcedureActual,
       vat, struct_pack(update_date, tender_quantity, performance_country) AS stored
FROM exportable_notices
JOIN (SELECT internal_code AS script_name, decimal_mark FROM source_profiles WHERE is_live) USING (script_name)
LEFT JOIN buyers USING (posting_id)
LEFT JOIN links USING (posting_id)
LEFT JOIN nested_lots USING (posting_id)
LEFT JOIN (SELECT DISTINCT posting_id, org_country FROM customer_details) USING (posting_id)
WHERE notice_text IS NOT NULL AND notice_title IS NOT NULL AND local_title IS NOT NULL AND publish_date IS NOT NULL
