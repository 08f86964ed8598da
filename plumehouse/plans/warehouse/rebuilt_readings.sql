-- The readings that the rebuild takes, once for each settled coordinate pair of their site.
-- uses: all_readings
WITH taken AS (
    SELECT * REPLACE (round(latitude::DOUBLE, 2)::FLOAT AS latitude, round(longitude::DOUBLE, 2)::FLOAT AS longitude)
    FROM all_readings
    WHERE state_code IS NOT NULL AND (feed = 'met' OR extracted_year = 2020)
), pairs AS (
    SELECT state_code, county_code, site_num, latitude, longitude
    FROM taken
    GROUP BY state_code, county_code, site_num, latitude, longitude
    QUALIFY rank() OVER (PARTITION BY state_code, county_code, site_num ORDER BY count(*) DESC) = 1
)
FROM (SELECT * EXCLUDE (latitude, longitude) FROM taken) LEFT JOIN pairs USING (state_code, county_code, site_num)
