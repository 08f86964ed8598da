-- uses: shown_readings
SELECT extracted_year, extracted_month, parameter_name, units_of_measure, count(*) AS readings,
       avg(finite_value) AS mean_value, min(finite_value) AS min_value, max(finite_value) AS max_value,
       any_value(running_mean) AS mean_12_months
FROM (SELECT *, month(date_gmt)::INT AS extracted_month,
             avg(finite_value) OVER (PARTITION BY parameter_name, units_of_measure
                                     ORDER BY date_trunc('month', date_gmt)
                                     RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW) AS running_mean
      FROM shown_readings)
GROUP BY ALL
