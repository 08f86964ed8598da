-- uses: all_readings
WITH directions AS (
    SELECT state_code, county_code, site_num, hour_start, first(finite_value ORDER BY poc, finite_value) AS direction
    FROM all_readings
    WHERE feed = 'met' AND parameter_code = 71020 AND units_of_measure = 'degrees' AND finite_value BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT state_code, county_code, site_num, parameter_code, units_of_measure,
       floor((direction::DOUBLE + 22.5) / 45)::INT % 8 AS sector, count(*) AS readings, avg(finite_value) AS mean_value,
       max(finite_value) AS max_value
FROM all_readings JOIN directions USING (state_code, county_code, site_num, hour_start)
WHERE feed = 'gases' AND parameter_code IS NOT NULL AND units_of_measure IS NOT NULL AND finite_value IS NOT NULL
GROUP BY ALL
