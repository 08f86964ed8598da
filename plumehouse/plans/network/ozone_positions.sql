-- Each site's position according to its dated ozone readings, in radians.
-- uses: ozone_readings
SELECT [state_code, county_code, site_num] AS site,
       radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
FROM ozone_readings
WHERE is_placed AND date_gmt IS NOT NULL
GROUP BY site, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, latitude, longitude) = 1
