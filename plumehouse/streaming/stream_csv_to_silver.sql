-- uses: bronze_to_silver
SELECT feed, date_gmt, state_code, parameter_code, count(*) AS row_count,
       count(*) FILTER (isfinite(sample_measurement)) AS measured_rows,
       max(sample_measurement) FILTER (isfinite(sample_measurement)) AS max_value
FROM bronze_to_silver
GROUP BY ALL
