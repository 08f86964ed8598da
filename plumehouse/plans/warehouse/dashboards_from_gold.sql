-- uses: loaded_facts, dim_datetime_merge, dim_parameter_merge, dim_location_merge, observations
SELECT CASE WHEN grouping(extracted_year) = 0 THEN 'trend' WHEN grouping(state_name) = 0 THEN 'state'
            ELSE 'parameter' END AS dashboard,
       extracted_year, extracted_month, state_name, parameter_name, units_of_measure, count(*) AS mart_rows,
       count(value) AS measured, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, CASE WHEN isfinite(sample_measurement) THEN sample_measurement END AS value FROM loaded_facts)
JOIN dim_datetime_merge USING (date_surr_key)
JOIN dim_parameter_merge USING (parameter_surr_key)
JOIN dim_location_merge USING (location_surr_key)
LEFT JOIN (SELECT DISTINCT sha256(units_of_measure) AS unit_surr_key, units_of_measure FROM observations)
    USING (unit_surr_key)
GROUP BY parameter_name, units_of_measure, GROUPING SETS ((extracted_year, extracted_month), (state_name), ())
