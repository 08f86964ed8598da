-- uses: monitor_hours
SELECT * EXCLUDE (hour_start, hourly_value), hour_start::DATE AS date_gmt, count(*)::INT AS hours,
       avg(hourly_value) AS mean_value, min(hourly_value) AS min_value, max(hourly_value) AS max_value,
       first(hour(hour_start) ORDER BY hourly_value DESC, hour_start)::INT AS max_hour, count(*) >= 18 AS complete
FROM monitor_hours
GROUP BY ALL
