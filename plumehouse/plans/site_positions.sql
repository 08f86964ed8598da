-- Each site's most frequent usable coordinate pair, also in radians.
-- uses: all_readings
SELECT state_code, county_code, site_num, latitude, longitude,
       radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
FROM all_readings
WHERE has_site AND is_placed
GROUP BY state_code, county_code, site_num, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num
                           ORDER BY count(*) DESC, latitude, longitude) = 1
