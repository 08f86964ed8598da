-- uses: base_readings
WITH months AS (
    SELECT state_code, county_code, site_num, parameter_code, extracted_year, month(date_gmt) AS season,
           avg(base_value) AS level
    FROM base_readings
    WHERE feed = 'gases'
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT state_code, county_code, site_num, parameter_code, count(*) AS pairs,
       median((later.level - earlier.level) / (later.extracted_year - earlier.extracted_year)) AS slope_per_year
FROM months AS later JOIN months AS earlier USING (state_code, county_code, site_num, parameter_code, season)
WHERE earlier.extracted_year < later.extracted_year
GROUP BY ALL
HAVING count(*) >= 3
