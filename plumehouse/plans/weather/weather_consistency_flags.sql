-- uses: base_readings
WITH hours AS (
    SELECT state_code, county_code, site_num, hour_start,
           avg(base_value) FILTER (parameter_code = 71030) AS temperature,
           avg(base_value) FILTER (parameter_code = 71050) AS dew_point,
           avg(base_value) FILTER (parameter_code = 71040) AS humidity,
           100 * exp(17.625 * dew_point / (243.04 + dew_point) - 17.625 * temperature / (243.04 + temperature))
               AS implied_humidity
    FROM base_readings
    WHERE feed = 'met' AND hour_start IS NOT NULL
    GROUP BY state_code, county_code, site_num, hour_start
)
SELECT state_code, county_code, site_num, hour_start, rule, temperature, dew_point, humidity, implied_humidity
FROM (SELECT *, 'humidity_out_of_range' AS rule FROM hours WHERE humidity NOT BETWEEN 0 AND 100
      UNION ALL SELECT *, 'dew_point_above_temperature' FROM hours WHERE dew_point > temperature + 0.5
      UNION ALL SELECT *, 'humidity_contradicts_dew_point' FROM hours WHERE abs(humidity - implied_humidity) > 10)
