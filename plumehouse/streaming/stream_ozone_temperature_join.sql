-- uses: ozone_readings
WITH ozone AS (
    SELECT state_code, county_code, site_num, hour_start, max(ppb) AS max_ozone_ppb
    FROM ozone_readings
    WHERE hour_start IS NOT NULL
    GROUP BY ALL
), temperature AS (
    SELECT state_code, county_code, site_num, hour_start,
           max(CASE units_of_measure WHEN 'degC' THEN finite_value::DOUBLE
                                     WHEN 'degF' THEN (finite_value::DOUBLE - 32) * 5 / 9 END) AS max_temperature
    FROM all_readings
    WHERE feed = 'met' AND parameter_code = 71030
    GROUP BY ALL
)
FROM ozone LEFT JOIN temperature USING (state_code, county_code, site_num, hour_start)
