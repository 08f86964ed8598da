-- uses: parsed_feed_rows as feed_rows, mart_reading_location_counts, mart_combined_metrics_with_date
SELECT state_name, county_name, count(total_readings) AS map_points,
       coalesce(sum(total_readings), 0)::BIGINT AS total_readings, count(fact_surr_key) AS metric_rows,
       min(extracted_date) AS first_date, max(extracted_date) AS last_date,
       max(sample_measurement) FILTER (isfinite(sample_measurement)) AS max_measurement
FROM (FROM mart_reading_location_counts UNION ALL BY NAME FROM mart_combined_metrics_with_date)
GROUP BY ALL
