WITH stated AS (
    SELECT row_id, unnest(['publish', 'deadline']) AS field,
           regexp_extract(unnest([published_text, deadline_text]), '(\d{4})-(\d\d?)-(\d\d?)', ['y', 'm', 'd']) AS hijri
    FROM profiled_rows WHERE profile.calendar = 'hijri'
), converted AS (
    SELECT row_id, field, try_cast(hijri.d AS INT) AS day_no,
           IF(day_no BETWEEN 1 AND try_cast(split_part(value, '#', 2) AS INT),
              try_cast(split_part(value, '#', 1) AS DATE) + day_no - 1, NULL) AS gregorian
    FROM stated LEFT JOIN lookup_values ON name = 'hijri_month' AND key = hijri.y || '-' || lpad(hijri.m, 2, '0')
)
SELECT row_id, max(gregorian) FILTER (field = 'publish') AS publish_day,
       max(gregorian) FILTER (field = 'deadline') AS deadline_day
FROM converted GROUP BY row_id
