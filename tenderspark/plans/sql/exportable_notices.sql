SELECT * FROM tender WHERE is_published AND lower(completed_steps) IS DISTINCT FROM 'deleted'
