-- uses: shown_readings
SELECT parameter_name, units_of_measure, count(*) AS readings,
       count(DISTINCT (state_code, county_code, site_num)) FILTER (has_site) AS sites, avg(finite_value) AS mean_value,
       stddev_samp(finite_value) AS stddev_value, min(finite_value) AS min_value,
       median(finite_value::DOUBLE) AS median_value, max(finite_value) AS max_value
FROM shown_readings
GROUP BY ALL
