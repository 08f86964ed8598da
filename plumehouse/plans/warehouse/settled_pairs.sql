-- Each site's most frequent coordinate pairs in each year.
-- uses: observations
SELECT load_year, state_code, county_code, site_num, latitude, longitude, count(*) AS pair_rows,
       (sum(count(*)) OVER site_year)::BIGINT AS site_rows
FROM observations
GROUP BY load_year, state_code, county_code, site_num, latitude, longitude
WINDOW site_year AS (PARTITION BY load_year, state_code, county_code, site_num)
QUALIFY count(*) = max(count(*)) OVER site_year
