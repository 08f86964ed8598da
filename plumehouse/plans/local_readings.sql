-- All readings with their local time, null where it cannot be read.
-- uses: all_readings
SELECT *,
       CASE WHEN regexp_full_match(date_local, '\d{4}-\d\d-\d\d')
             AND regexp_full_match(time_local, '([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') END AS local_datetime
FROM all_readings
