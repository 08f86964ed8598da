-- uses: mart_combined_metrics_with_date
SELECT extracted_date, state_name, county_name, count(*) AS mart_rows, count(DISTINCT fact_surr_key) AS distinct_facts,
       avg(sample_measurement) FILTER (isfinite(sample_measurement)) AS mean_value,
       max(sample_measurement) FILTER (isfinite(sample_measurement)) AS max_value
FROM mart_combined_metrics_with_date
WHERE extracted_year = 2020 AND extracted_month = 7 AND parameter_name = 'Ozone'
GROUP BY ALL
