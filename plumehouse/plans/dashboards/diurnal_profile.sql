-- uses: local_readings
SELECT state_code, parameter_code, units_of_measure, isodow(local_datetime) >= 6 AS is_weekend,
       hour(local_datetime)::INT AS local_hour, count(*) AS readings, count(DISTINCT date_local) AS days,
       avg(finite_value) AS mean_value
FROM local_readings
WHERE feed = 'gases'
  AND COLUMNS(['state_code', 'parameter_code', 'units_of_measure', 'finite_value', 'local_datetime']) IS NOT NULL
GROUP BY ALL
