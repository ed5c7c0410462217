WITH parts AS (
    SELECT *,
           try_cast(regexp_extract(lower(deadline_text), '(?:^|\D)(\d{1,4}) *(?:days|dias)', 1) AS INT) AS period,
           regexp_extract(upper(deadline_time_text), '(\d\d?):(\d\d)( [AP]M)?', ['h', 'm', 'half']) AS clock
    FROM profiled_rows JOIN normalize_dates USING (row_id)
), timed AS (
    SELECT *, try_cast(clock.h AS INT) AS h,
           CASE WHEN try_cast(clock.m AS INT) > 59 THEN NULL
                WHEN coalesce(clock.half, '') = '' THEN IF(h < 24, h, NULL)
                WHEN h BETWEEN 1 AND 12 THEN h % 12 + IF(clock.half = ' PM', 12, 0) END AS hour_of_day
    FROM parts
)
SELECT row_id,
       CASE WHEN period IS NOT NULL THEN publish_date + to_days(period)
            WHEN coalesce(trim(deadline_text, $space), '') = '' THEN opening_date
            WHEN hour_of_day IS NULL THEN deadline_date
            ELSE deadline_date::DATE + to_hours(hour_of_day) + to_minutes(try_cast(clock.m AS INT))
       END AS notice_deadline,
       CASE WHEN period IS NOT NULL THEN 'relative'
            WHEN coalesce(trim(deadline_text, $space), '') = '' THEN 'opening'
            ELSE 'stated' END AS basis
FROM timed
