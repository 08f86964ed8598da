-- uses: shown_readings
SELECT state_name, parameter_name, units_of_measure, count(*) AS readings, avg(finite_value) AS mean_value,
       count(*) / any_value(state_rows) AS share_of_state, any_value(series_mean) AS overall_mean
FROM (SELECT *, count(*) OVER (PARTITION BY state_name) AS state_rows,
             avg(finite_value) OVER (PARTITION BY parameter_name, units_of_measure) AS series_mean
      FROM shown_readings
      WHERE feed = 'gases')
GROUP BY ALL
