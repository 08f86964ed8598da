-- uses: ranked_versions
SELECT date_trunc('month', combined_datetime)::DATE AS month_start, state_code, parameter_code, units_of_measure,
       count(*) FILTER (wins_in_feeds AND isfinite(sample_measurement)) AS readings_before,
       count(*) FILTER (wins AND isfinite(sample_measurement)) AS readings_after,
       avg(sample_measurement) FILTER (wins_in_feeds AND isfinite(sample_measurement)) AS mean_before,
       avg(sample_measurement) FILTER (wins AND isfinite(sample_measurement)) AS mean_after
FROM ranked_versions
WHERE wins OR wins_in_feeds
GROUP BY ALL
HAVING bool_or(is_revised)
