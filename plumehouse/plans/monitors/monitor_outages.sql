-- uses: monitor_hours
SELECT * EXCLUDE (hour_start, hourly_value), lag(hour_start) OVER in_time + INTERVAL 1 HOUR AS first_missing,
       hour_start - INTERVAL 1 HOUR AS last_missing, date_diff('hour', first_missing, hour_start) AS missing_hours
FROM monitor_hours
WINDOW in_time AS (PARTITION BY state_code, county_code, site_num, parameter_code, poc, units_of_measure
                   ORDER BY hour_start)
QUALIFY missing_hours >= 3
