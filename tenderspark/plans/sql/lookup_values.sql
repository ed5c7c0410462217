-- The winning entry for each key of each lookup.
SELECT name, key, arg_min(value, entry_id) AS value, min(entry_id) AS entry_id FROM lookup_entries GROUP BY ALL
