-- uses: all_readings
WITH once_each AS (
    SELECT DISTINCT state_code, county_code, site_num, parameter_code, poc, units_of_measure, combined_datetime,
                    finite_value
    FROM all_readings
    WHERE feed = 'gases'
      AND COLUMNS(['state_code', 'parameter_code', 'units_of_measure', 'combined_datetime', 'finite_value']) IS NOT NULL
)
SELECT time_bucket(INTERVAL 6 HOUR, combined_datetime) - to_hours(hours_back) AS window_start, state_code,
       parameter_code, units_of_measure, count(*) AS readings, avg(finite_value) AS mean_value,
       max(finite_value) AS max_value
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM once_each)
GROUP BY ALL
