WITH budgets AS (
    SELECT row_id, coalesce(rules.currency, profile.currency) AS currency,
           IF(net_wording IS NOT NULL, amount, NULL) AS netbudgetlc,
           IF(net_wording IS NULL, amount, NULL) AS grossbudgetlc,
           try_cast(regexp_extract(amount_text, '(\d+(?:[.,]\d+)?) ?%', 1).replace(',', '.') AS DOUBLE) AS vat
    FROM profiled_rows JOIN rule_results rules USING (row_id) JOIN normalize_amounts USING (row_id)
)
SELECT * EXCLUDE (vat), IF(currency = 'EUR', netbudgetlc, NULL) AS netbudgeteuro,
       IF(currency = 'EUR', grossbudgetlc, NULL) AS grossbudgeteuro, vat
FROM budgets
