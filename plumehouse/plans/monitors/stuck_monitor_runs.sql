-- uses: monitor_hours
SELECT * EXCLUDE (run)
FROM (SELECT * EXCLUDE (hour_start, hourly_value), min(hour_start) AS first_hour, max(hour_start) AS last_hour,
             count(*)::INT AS hours, hourly_value AS stuck_value
      FROM (SELECT *, hour_start - to_hours(row_number() OVER (
                          PARTITION BY state_code, county_code, site_num, parameter_code, poc, units_of_measure,
                                       hourly_value
                          ORDER BY hour_start)) AS run
            FROM monitor_hours)
      GROUP BY ALL)
WHERE hours >= 6
