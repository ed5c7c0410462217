-- All columns but the new id.
WITH counted AS (
    SELECT *, [len([entry FOR entry IN entries IF json_type(entry) = 'OBJECT']) FOR entries IN [
        record->'$.customer_details[*]', record->'$.attachments[*]', record->'$.cpvs[*]', record->'$.custom_tags[*]',
        record->'$.tender_criteria[*]', record->'$.funding_agencies[*]', record->'$.performance_country[*]',
        record->'$.performance_state[*]', record->'$.lot_details[*]', record->'$.lot_details[*].award_details[*]',
        record->'$.lot_details[*].lot_cpvs[*]', record->'$.lot_details[*].lot_criteria[*]']] AS n
    FROM valid_records
)
SELECT file_id, position, script_name, local_title, n[1] AS customer_details, n[2] AS attachments, n[3] AS cpvs,
       n[4] AS custom_tags, n[5] AS tender_criteria, n[6] AS funding_agencies, n[7] AS performance_country,
       n[8] AS performance_state, n[9] AS lot_details, n[10] AS award_details, n[11] AS lot_cpvs, n[12] AS lot_criteria
FROM counted
