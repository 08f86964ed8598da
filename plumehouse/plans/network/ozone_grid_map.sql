-- uses: ozone_positions
WITH grid_rows AS (
    SELECT *,
           unnest(generate_series(round(4 * degrees(north))::INT - 3, round(4 * degrees(north))::INT + 3)) AS lat_index
    FROM ozone_positions
), distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin((north - radians(lat_index / 4)) / 2) ^ 2
                  + cos(north) * cos(radians(lat_index / 4)) * sin((east - radians(lon_index / 4)) / 2) ^ 2))) AS km
    FROM (SELECT *, unnest(generate_series(-720, 719)) AS lon_index FROM grid_rows WHERE abs(lat_index) <= 360)
), annual AS (
    SELECT [state_code, county_code, site_num] AS site, extracted_year, avg(ppb) AS level
    FROM ozone_readings
    WHERE date_gmt IS NOT NULL
    GROUP BY ALL
)
SELECT extracted_year, lat_index::INT AS lat_index, lon_index::INT AS lon_index, count(*) AS sites,
       sum(level / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS ozone_ppb
FROM annual JOIN distances USING (site)
WHERE km <= 50
GROUP BY ALL
