-- uses: settled_pairs
SELECT * RENAME (load_year AS extracted_year), (count(*) OVER site_year)::INT AS tied_pairs,
       row_number() OVER (site_year ORDER BY latitude, longitude) = 1 AS preferred
FROM settled_pairs
WINDOW site_year AS (PARTITION BY load_year, state_code, county_code, site_num)
