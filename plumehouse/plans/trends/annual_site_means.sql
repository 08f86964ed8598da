-- Each site's mean of each gas per year, in base units.
-- uses: base_readings
SELECT state_code, county_code, site_num, parameter_code, extracted_year, count(*) AS readings,
       avg(base_value) AS mean_value
FROM base_readings
WHERE feed = 'gases'
GROUP BY ALL
