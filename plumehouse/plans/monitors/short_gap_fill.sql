-- uses: gas_monitor_hours
WITH short_gaps AS (
    SELECT *, (date_diff('hour', hour_start, lead(hour_start) OVER in_time) - 1)::INT AS gap_hours,
           lead(hourly_value::DOUBLE) OVER in_time - hourly_value::DOUBLE AS rise
    FROM gas_monitor_hours
    WINDOW in_time AS (PARTITION BY state_code, county_code, site_num, parameter_code, poc, units_of_measure
                       ORDER BY hour_start)
    QUALIFY gap_hours BETWEEN 1 AND 3
)
SELECT * EXCLUDE (hourly_value, rise, step) REPLACE (hour_start + to_hours(step) AS hour_start),
       hourly_value::DOUBLE + rise * step / (gap_hours + 1) AS filled_value
FROM (SELECT *, unnest(generate_series(1, gap_hours)) AS step FROM short_gaps)
