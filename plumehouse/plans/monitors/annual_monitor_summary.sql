-- uses: gas_monitor_hours
SELECT * EXCLUDE (mean_value, ascending), hours / (24 * dayofyear(make_date(extracted_year, 12, 31))) AS capture,
       mean_value, ascending[(50 * hours + 99) // 100] AS p50, ascending[(98 * hours + 99) // 100] AS p98,
       ascending[hours - 1] AS second_max, ascending[hours] AS max_value
FROM (SELECT * EXCLUDE (hour_start, hourly_value), year(hour_start)::INT AS extracted_year, count(*)::INT AS hours,
             avg(hourly_value) AS mean_value, list(hourly_value ORDER BY hourly_value) AS ascending
      FROM gas_monitor_hours
      GROUP BY ALL)
