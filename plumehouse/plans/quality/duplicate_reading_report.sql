-- uses: all_readings
SELECT feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime, count(*) AS copies,
       count(DISTINCT (sample_measurement, units_of_measure)) AS distinct_values, distinct_values > 1 AS conflicting,
       min(finite_value) AS min_value, max(finite_value) AS max_value
FROM all_readings
WHERE has_site AND COLUMNS(['parameter_code', 'poc', 'combined_datetime']) IS NOT NULL
GROUP BY feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime
HAVING count(*) > 1
