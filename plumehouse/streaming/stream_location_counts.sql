-- uses: all_readings
WITH leaders AS (
    SELECT state_code, county_code, site_num, rounded_latitude AS latitude, rounded_longitude AS longitude,
           count(*) AS pair_rows
    FROM all_readings
    WHERE isfinite(rounded_latitude) AND isfinite(rounded_longitude)
      AND rounded_latitude <> 0 AND rounded_longitude <> 0
    GROUP BY state_code, county_code, site_num, rounded_latitude, rounded_longitude
    QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num
                               ORDER BY count(*) DESC, rounded_latitude, rounded_longitude) = 1
), totals AS (
    SELECT state_code, county_code, site_num, count(*) AS total_readings, max(date_gmt) AS last_date
    FROM all_readings
    GROUP BY ALL
)
FROM leaders JOIN totals USING (state_code, county_code, site_num)
