-- uses: exceeding_readings
SELECT state_code, county_code, site_num, parameter_code, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start)::INT AS hours, max(ratio) AS peak_ratio
FROM (SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY state_code, county_code, site_num, parameter_code
                                                         ORDER BY hour_start)) AS run
      FROM exceeding_readings
      WHERE has_site AND hour_start IS NOT NULL)
GROUP BY state_code, county_code, site_num, parameter_code, run
