-- The usable entries of all lookups.
SELECT entry_id, lookup_name AS name, trim(lookup_key, $space) AS exact_key, lower(exact_key) AS key,
       trim(lookup_value, $space) AS value
FROM lookups
WHERE exact_key <> '' AND value <> ''
