-- uses: exceeding_readings
WITH steps AS (
    SELECT *, date_diff('second', lag(combined_datetime) OVER (PARTITION BY state_code, county_code, parameter_code
                                                               ORDER BY combined_datetime), combined_datetime) AS step
    FROM exceeding_readings
    WHERE has_site AND combined_datetime IS NOT NULL
)
SELECT state_code, county_code, parameter_code,
       min(combined_datetime) AS first_time, max(combined_datetime) AS last_time,
       count(DISTINCT site_num) AS sites, max(ratio) AS peak_ratio
FROM (SELECT *, count(*) FILTER (step >= 3 * 3600) OVER (PARTITION BY state_code, county_code, parameter_code
                                                         ORDER BY combined_datetime) AS alert_no
      FROM steps)
GROUP BY state_code, county_code, parameter_code, alert_no
