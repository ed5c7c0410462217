SELECT region, count(*)::INT AS sources,
       list({'script_name': internal_code, 'scheduled_time': scheduled_time,
             'server': IF(instance_name = 1, 'Windows', 'Linux')} ORDER BY appsource_dataid) AS schedule
FROM app_sources WHERE status IN (1, 13) AND region IS NOT NULL GROUP BY region
