-- uses: ozone_positions
WITH neighbours AS (
    SELECT one.site, other.site AS neighbour,
           2 * 6371 * asin(sqrt(least(1, sin((one.north - other.north) / 2) ^ 2
               + cos(one.north) * cos(other.north) * sin((one.east - other.east) / 2) ^ 2))) AS km
    FROM ozone_positions AS one
    JOIN ozone_positions AS other ON other.north BETWEEN one.north - radians(1) AND one.north + radians(1)
    WHERE one.site <> other.site AND km <= 50
    QUALIFY row_number() OVER (PARTITION BY one.site ORDER BY round(km, 9), other.site) <= 3
), days AS (
    SELECT [state_code, county_code, site_num] AS site, date_gmt, avg(ppb) AS level FROM ozone_readings GROUP BY ALL
), shared AS (
    SELECT own.*, avg(other.level) AS neighbour_level
    FROM days AS own
    JOIN neighbours USING (site)
    JOIN days AS other ON other.site = neighbour AND other.date_gmt = own.date_gmt
    GROUP BY ALL
)
SELECT site[1]::INT AS state_code, site[2]::INT AS county_code, site[3] AS site_num,
       year(date_gmt)::INT AS extracted_year,
       count(*)::INT AS shared_days, avg(level) AS own_mean, avg(neighbour_level) AS neighbour_mean
FROM shared
GROUP BY ALL
