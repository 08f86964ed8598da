-- uses: base_readings
WITH speeds AS (
    SELECT state_code, county_code, site_num, date_gmt, hour_start, avg(base_value) AS speed
    FROM base_readings
    WHERE feed = 'met' AND parameter_code = 71010 AND base_value >= 0
    GROUP BY ALL
), directions AS (
    SELECT state_code, county_code, site_num, hour_start,
           avg(sin(radians(base_value))) AS east, avg(cos(radians(base_value))) AS north
    FROM base_readings
    WHERE feed = 'met' AND parameter_code = 71020 AND base_value BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT state_code, county_code, site_num, date_gmt, count(*)::INT AS hours,
       count(*) FILTER (speed < 0.5)::INT AS calm_hours, avg(speed) AS mean_speed,
       sqrt(avg(speed * east) ** 2 + avg(speed * north) ** 2) AS resultant_speed,
       CASE WHEN resultant_speed > 1e-9
            THEN round(degrees(atan2(avg(speed * east), avg(speed * north))) + 360, 1) % 360 END AS resultant_direction,
       resultant_speed / nullif(mean_speed, 0) AS steadiness
FROM speeds JOIN directions USING (state_code, county_code, site_num, hour_start)
GROUP BY state_code, county_code, site_num, date_gmt
