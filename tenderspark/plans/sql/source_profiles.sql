-- The registry row that counts for each source.
SELECT * FROM app_sources
WHERE internal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY internal_code ORDER BY appsource_dataid) = 1
