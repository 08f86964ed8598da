-- uses: base_readings
WITH temperatures AS (
    SELECT state_code, county_code, site_num, combined_datetime, combined_datetime AS measured_at,
           avg(base_value) AS level
    FROM base_readings
    WHERE feed = 'met' AND parameter_code = 71030 AND combined_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure, combined_datetime, sample_measurement,
       CASE WHEN measured_at >= combined_datetime - INTERVAL 3 HOUR THEN measured_at END AS temperature_time,
       CASE WHEN temperature_time IS NOT NULL THEN level END AS temperature
FROM (FROM all_readings WHERE feed = 'gases' AND has_site AND combined_datetime IS NOT NULL)
ASOF LEFT JOIN temperatures USING (state_code, county_code, site_num, combined_datetime)
