-- uses: all_readings
SELECT *, last_time < max(last_time) OVER () - INTERVAL 72 HOUR AS silent
FROM (SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure,
             max(combined_datetime) AS last_time,
             first(finite_value ORDER BY combined_datetime DESC, finite_value DESC) AS latest_value,
             count(*) AS readings
      FROM all_readings
      WHERE has_site
        AND COLUMNS(['parameter_code', 'poc', 'units_of_measure', 'combined_datetime', 'finite_value']) IS NOT NULL
      GROUP BY ALL)
