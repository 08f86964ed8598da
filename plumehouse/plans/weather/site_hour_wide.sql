-- uses: base_readings
SELECT state_code, county_code, site_num, hour_start,
       avg(base_value) FILTER (parameter_code = 51010) AS carbon_monoxide,
       avg(base_value) FILTER (parameter_code = 51020) AS sulfur_dioxide,
       avg(base_value) FILTER (parameter_code = 51030) AS nitrogen_dioxide,
       avg(base_value) FILTER (parameter_code = 51040) AS ozone,
       avg(base_value) FILTER (parameter_code = 71010) AS wind_speed,
       avg(base_value) FILTER (parameter_code = 71030) AS temperature,
       avg(base_value) FILTER (parameter_code = 71040) AS humidity,
       avg(base_value) FILTER (parameter_code = 71050) AS dew_point,
       avg(base_value) FILTER (parameter_code = 71060) AS pressure,
       count(*) AS readings
FROM base_readings
WHERE hour_start IS NOT NULL AND parameter_code IN (51010, 51020, 51030, 51040, 71010, 71030, 71040, 71050, 71060)
GROUP BY ALL
