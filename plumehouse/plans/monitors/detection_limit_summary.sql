-- uses: all_readings
SELECT extracted_year, parameter_code, units_of_measure, method_code, count(*) AS readings,
       count(detection_limit) AS with_limit, count(*) FILTER (finite_value < detection_limit) AS below_limit,
       avg(finite_value) AS mean_value,
       avg(if(finite_value < detection_limit, detection_limit::DOUBLE / 2, finite_value)) AS substituted_mean
FROM (SELECT *, CASE WHEN regexp_full_match(mdl, '\d+(\.\d+)?') THEN try_cast(mdl AS FLOAT) END AS detection_limit
      FROM all_readings)
WHERE feed = 'gases' AND COLUMNS(['date_gmt', 'parameter_code', 'finite_value']) IS NOT NULL
GROUP BY ALL
