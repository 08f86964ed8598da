-- Each monitor's greatest measurement per hour in the gas feed.
-- uses: all_readings
SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure, hour_start,
       max(finite_value) AS hourly_value
FROM all_readings
WHERE feed = 'gases' AND has_site
  AND COLUMNS(['parameter_code', 'poc', 'units_of_measure', 'hour_start', 'finite_value']) IS NOT NULL
GROUP BY ALL
