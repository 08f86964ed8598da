-- uses: gas_monitor_hours
WITH centred AS (
    SELECT *, (state_code, county_code, site_num, parameter_code, poc, units_of_measure,
               date_trunc('month', hour_start)) AS monitor_month,
           median(hourly_value::DOUBLE) OVER (PARTITION BY monitor_month) AS month_median
    FROM gas_monitor_hours
    QUALIFY count(*) OVER (PARTITION BY monitor_month) >= 24
), scaled AS (
    SELECT *, median(abs(hourly_value::DOUBLE - month_median)) OVER (PARTITION BY monitor_month) AS month_mad
    FROM centred
)
SELECT * EXCLUDE (monitor_month), 0.6745::DOUBLE * (hourly_value::DOUBLE - month_median) / month_mad AS score
FROM scaled
WHERE month_mad > 0 AND abs(score) > 3.5
