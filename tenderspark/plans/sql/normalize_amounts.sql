SELECT row_id,
       list_max([try_cast(regexp_replace(n, IF(profile.decimal_mark = ',', '[^0-9,]', '[^0-9.]'), '', 'g')
                              .replace(',', '.') AS DOUBLE)
                 FOR n IN regexp_extract_all(amount_text, '\d+(?:[., \x{A0}]\d+)*(?: ?%)?')
                 IF NOT ends_with(n, '%')]) AS raw_amount,
       coalesce(try_cast(magnitude AS DOUBLE), 1) AS factor,
       raw_amount * factor AS amount
FROM profiled_rows JOIN rule_results USING (row_id)
