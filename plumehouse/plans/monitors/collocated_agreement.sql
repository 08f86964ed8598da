-- uses: gas_monitor_hours
SELECT * EXCLUDE (hour_start, hourly_value, peer_level), year(hour_start)::INT AS extracted_year,
       count(*)::INT AS paired_hours, avg(hourly_value) AS own_mean, avg(peer_level) AS peer_mean,
       sqrt(avg((hourly_value::DOUBLE - peer_level) ^ 2)) AS rms_difference
FROM (SELECT *, avg(hourly_value) OVER (
                    PARTITION BY state_code, county_code, site_num, parameter_code, units_of_measure, hour_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peer_level
      FROM gas_monitor_hours)
WHERE peer_level IS NOT NULL
GROUP BY ALL
