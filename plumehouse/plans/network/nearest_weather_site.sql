-- uses: site_distances
WITH feed_sites AS (
    SELECT DISTINCT feed, [state_code, county_code, site_num] AS site FROM all_readings WHERE has_site
), nearest AS (
    FROM site_distances
    WHERE km <= 100 AND neighbour IN (SELECT site FROM feed_sites WHERE feed = 'met')
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY round(km, 9), neighbour <> site, neighbour) = 1
)
SELECT state_code, county_code, site_num, neighbour[1]::INT AS weather_state_code,
       neighbour[2]::INT AS weather_county_code, neighbour[3] AS weather_site_num, km AS distance_km
FROM (SELECT *, [state_code, county_code, site_num] AS site FROM site_positions)
JOIN feed_sites USING (site)
LEFT JOIN nearest USING (site)
WHERE feed = 'gases'
