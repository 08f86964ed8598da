-- uses: ozone_readings
WITH valid_windows AS (
    SELECT state_code, county_code, site_num, hour_start::DATE AS date_gmt, avg(avg(ppb)) OVER eight_hours AS level
    FROM ozone_readings
    WHERE hour_start IS NOT NULL
    GROUP BY state_code, county_code, site_num, hour_start
    WINDOW eight_hours AS (PARTITION BY state_code, county_code, site_num ORDER BY hour_start
                           RANGE BETWEEN CURRENT ROW AND INTERVAL 7 HOUR FOLLOWING)
    QUALIFY count(*) OVER eight_hours >= 6
)
SELECT * EXCLUDE (level), count(*)::INT AS valid_windows, max(level) AS max_8h_ppb FROM valid_windows GROUP BY ALL
