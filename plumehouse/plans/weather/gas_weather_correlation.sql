-- uses: base_readings
WITH hourly AS (
    SELECT feed, state_code, county_code, site_num, hour_start, parameter_code, round(avg(base_value), 10) AS level
    FROM base_readings
    WHERE parameter_code <> 71020
    GROUP BY ALL
)
SELECT state_code, county_code, site_num, gas.parameter_code AS gas_code, weather.parameter_code AS weather_code,
       count(*) AS shared_hours,
       CASE WHEN min(gas.level) < max(gas.level) AND min(weather.level) < max(weather.level)
            THEN corr(gas.level, weather.level) END AS correlation
FROM hourly AS gas JOIN hourly AS weather USING (state_code, county_code, site_num, hour_start)
WHERE gas.feed = 'gases' AND weather.feed = 'met'
GROUP BY ALL
HAVING count(*) >= 24
