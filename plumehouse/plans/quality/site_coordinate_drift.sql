-- uses: site_positions
WITH distances AS (
    SELECT state_code, county_code, site_num, usual.latitude, usual.longitude,
           if(is_placed, radians(own.latitude::DOUBLE), NULL) AS own_north,
           if(is_placed, radians(own.longitude::DOUBLE), NULL) AS own_east,
           sin((own_north - north) / 2) ^ 2 + cos(own_north) * cos(north) * sin((own_east - east) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM all_readings AS own LEFT JOIN site_positions AS usual USING (state_code, county_code, site_num)
    WHERE has_site
)
SELECT state_code, county_code, site_num, latitude, longitude, count(*) - count(km) AS unusable_rows,
       count(DISTINCT (own_north, own_east)) FILTER (km IS NOT NULL) AS distinct_pairs,
       count(*) FILTER (km > 0.1) AS far_rows, max(km) AS max_km
FROM distances
GROUP BY ALL
