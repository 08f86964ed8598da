-- uses: all_readings
WITH revisions AS (
    SELECT *, year(date_gmt)::INT AS extracted_year,
           date_gmt + date_trunc('second', time_gmt)::TIME AS combined_datetime,
           round(latitude::DOUBLE, 5)::FLOAT AS rounded_latitude,
           round(longitude::DOUBLE, 5)::FLOAT AS rounded_longitude
    FROM revised_readings
    WHERE year(date_gmt) = 2021
      AND COLUMNS(['state_code', 'county_code', 'site_num', 'parameter_code', 'poc', 'time_gmt']) IS NOT NULL
), late AS (
    FROM revisions
    ANTI JOIN all_readings USING (feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime)
), loads AS (
    SELECT *, sha256(state_code || '_' || county_code || '_' || site_num) AS location_surr_key
    FROM (SELECT *, unnest([false, true]) AS is_after FROM all_readings
          UNION ALL BY NAME SELECT *, true AS is_after FROM late)
    WHERE state_code IS NOT NULL AND date_gmt IS NOT NULL
), pairs AS (
    SELECT is_after, extracted_year, location_surr_key
    FROM loads
    GROUP BY is_after, extracted_year, location_surr_key, rounded_latitude, rounded_longitude
    QUALIFY rank() OVER (PARTITION BY is_after, extracted_year, location_surr_key ORDER BY count(*) DESC) = 1
)
SELECT extracted_year AS load_year, location_surr_key, count(*) FILTER (NOT is_after) AS facts_before,
       count(*) FILTER (is_after) AS facts_after
FROM loads
LEFT JOIN pairs AS own_pair USING (is_after, extracted_year, location_surr_key)
LEFT JOIN pairs AS member_pair USING (is_after, extracted_year, location_surr_key)
LEFT JOIN (SELECT DISTINCT is_after, extracted_year, location_surr_key, state_name, county_name FROM loads)
    USING (is_after, extracted_year, location_surr_key)
LEFT JOIN (SELECT DISTINCT is_after, extracted_year, parameter_code, parameter_name FROM loads)
    USING (is_after, extracted_year, parameter_code)
LEFT JOIN (SELECT DISTINCT is_after, extracted_year, method_code, method_type, method_name FROM loads)
    USING (is_after, extracted_year, method_code)
GROUP BY ALL
