SELECT row_id, p.value AS type_of_procedure, coalesce(c.value, profile.country) AS country, s.value AS org_state
FROM profiled_rows
LEFT JOIN lookup_values p ON p.name = 'procedure' AND p.key = lower(trim(procedure_text, $space))
LEFT JOIN lookup_values c ON c.name = 'country' AND c.key = lower(trim(country_text, $space))
LEFT JOIN lookup_values s
       ON s.name = 'city_state' AND s.key = lower(trim(regexp_extract(contact_text, 'City:(.*)', 1), $space))
