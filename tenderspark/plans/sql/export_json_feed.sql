SELECT * EXCLUDE (stored) FROM feed_documents
WHERE stored.update_date BETWEEN '2024-04-26 00:00:53.771' AND '2024-06-01'
