SELECT identifier, country,
       coalesce(grossBudgetEuro, 0) AS grossBudgetEuro, coalesce(grossBudgetLC, 0) AS grossBudgetLC,
       coalesce(netBudgetEuro, 0) AS netBudgetEuro, coalesce(netBudgetLC, 0) AS netBudgetLC, coalesce(vat, 0) AS vat,
       coalesce(minQuantity, 0) AS minQuantity, coalesce(maxQuantity, 0) AS maxQuantity,
       coalesce(isCanceled, false) AS isCanceled, currency, submissionDeadline,
       [coalesce(lot.number, 0) FOR lot IN lots] AS lot_numbers,
       [coalesce(lot.quantity, 0) FOR lot IN lots] AS lot_quantities,
       try_cast(regexp_extract(tenderCPVCodes, '^\d+$') AS INT)::VARCHAR AS tenderCPVCodes,
       try_cast(regexp_replace(stored.tender_quantity, '\D', '', 'g') AS INT) AS quantity,
       greatest(len(stored.performance_country), 1)::INT AS copies
FROM feed_documents SEMI JOIN export_json_feed USING (identifier)
