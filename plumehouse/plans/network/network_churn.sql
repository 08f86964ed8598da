-- uses: all_readings
WITH active AS (
    FROM all_readings WHERE has_site AND date_gmt IS NOT NULL
), site_years AS (
    SELECT *, unnest((SELECT list(DISTINCT extracted_year) FROM active)) AS extracted_year
    FROM (SELECT state_code, county_code, site_num, list(DISTINCT extracted_year) AS record FROM active GROUP BY ALL)
)
SELECT state_code, extracted_year, count(*) FILTER (is_active) AS active_sites, count(*) FILTER (is_new) AS new_sites,
       count(*) FILTER (is_active AND was_active) AS continuing_sites,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_sites,
       count(*) FILTER (was_active AND NOT is_active) AS silent_sites
FROM (SELECT *, extracted_year IN record AS is_active, extracted_year - 1 IN record AS was_active,
             extracted_year = list_min(record) AS is_new
      FROM site_years)
GROUP BY ALL
