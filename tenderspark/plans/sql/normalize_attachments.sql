WITH entries AS (
    SELECT row_id, generate_subscripts(documents, 1)::INT AS position, unnest(documents) AS entry FROM profiled_rows
), parts AS (
    SELECT *, split(entry.file_name, '.') AS pieces,
           regexp_extract(lower(entry.size_text), '(\d+(?:[.,]\d+)?) *(bytes|[kmg][bo])', ['number', 'unit']) AS size
    FROM entries
)
SELECT row_id, position,
       nullif(trim(IF(len(pieces) > 1, array_to_string(pieces[:-2], '.'), pieces[1]), $space), '') AS file_name,
       nullif(trim(IF(len(pieces) > 1, pieces[-1], NULL), $space), '') AS file_type,
       try_cast(replace(size.number, ',', '.') AS DOUBLE) * 1024 ** (instr('bkmg', size.unit[1]) - 1) AS file_size
FROM parts
