-- The distance between any two sites that are under a degree of latitude apart.
-- uses: site_positions
SELECT [one.state_code, one.county_code, one.site_num] AS site,
       [other.state_code, other.county_code, other.site_num] AS neighbour,
       2 * 6371 * asin(sqrt(least(1, sin((one.north - other.north) / 2) ^ 2
                                     + cos(one.north) * cos(other.north) * sin((one.east - other.east) / 2) ^ 2))) AS km
FROM site_positions AS one JOIN site_positions AS other ON other.latitude BETWEEN one.latitude - 1 AND one.latitude + 1
