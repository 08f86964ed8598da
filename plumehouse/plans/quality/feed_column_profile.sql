-- uses: feed_rows
WITH as_text AS (
    SELECT feed, year(date_gmt)::INT AS extracted_year, COLUMNS(* EXCLUDE (feed))::VARCHAR
    FROM (SELECT * REPLACE (date_trunc('second', time_gmt)::TIME AS time_gmt, if(latitude = 0, 0, latitude) AS latitude,
                            if(longitude = 0, 0, longitude) AS longitude,
                            if(sample_measurement = 0, 0, sample_measurement) AS sample_measurement)
          FROM feed_rows)
)
SELECT feed, extracted_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_name NOT IN ('state_code', 'county_code', 'site_num', 'parameter_code',
            'latitude', 'longitude', 'date_gmt', 'time_gmt', 'sample_measurement')))::INT AS max_length
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed, extracted_year))))
GROUP BY ALL
