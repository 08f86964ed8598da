-- uses: observations
WITH described AS (
    SELECT state_code, county_code, site_num, load_year, latitude, longitude, state_name, county_name
    FROM observations
    WHERE has_site
    GROUP BY state_code, county_code, site_num, load_year, latitude, longitude, state_name, county_name
    QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num, load_year
                               ORDER BY count(*) DESC, latitude, longitude, state_name, county_name) = 1
), changed AS (
    FROM described
    WINDOW years AS (PARTITION BY state_code, county_code, site_num ORDER BY load_year)
    QUALIFY (latitude, longitude, state_name, county_name)
            IS DISTINCT FROM lag((latitude, longitude, state_name, county_name)) OVER years
)
SELECT state_code, county_code, site_num, (row_number() OVER in_order)::INT AS version_no, latitude, longitude,
       state_name, county_name, load_year AS valid_from_year, lead(load_year) OVER in_order AS valid_to_year
FROM changed
WINDOW in_order AS (PARTITION BY state_code, county_code, site_num ORDER BY load_year)
