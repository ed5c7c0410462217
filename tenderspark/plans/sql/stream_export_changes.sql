SELECT identifier, country, sourceName, tenderId, documentType, len(customer)::INT AS buyers,
       len(attachments)::INT AS attachments, coalesce(len(lots), 0)::INT AS lots,
       coalesce(list_sum([len(lot.awardDetails) FOR lot IN lots]), 0)::INT AS awards, 1 AS log_rows
FROM feed_documents
