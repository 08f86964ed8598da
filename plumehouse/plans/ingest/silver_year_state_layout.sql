-- uses: all_readings
SELECT feed, extracted_year, state_code, count(*) AS row_count,
       count(DISTINCT (county_code, site_num)) FILTER (county_code IS NOT NULL AND site_num IS NOT NULL) AS sites,
       count(sample_measurement) AS measured_rows,
       min(combined_datetime) AS first_time, max(combined_datetime) AS last_time
FROM all_readings
GROUP BY ALL
