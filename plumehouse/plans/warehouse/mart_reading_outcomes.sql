-- uses: all_readings, yearly_parameters, dim_parameter_merge
SELECT extracted_year, parameter_code, parameter_name,
       CASE WHEN state_code IS NULL THEN 'no_state'
            WHEN date_gmt IS NULL THEN 'no_date'
            WHEN time_gmt IS NULL THEN 'no_time'
            WHEN NOT has_site THEN 'no_site'
            WHEN parameter_code IS NULL THEN 'no_parameter'
            WHEN is_resolved THEN 'shown'
            ELSE 'renamed_parameter' END AS outcome,
       count(*) AS readings
FROM all_readings
LEFT JOIN (SELECT DISTINCT load_year AS extracted_year, parameter_code, true AS is_resolved
           FROM yearly_parameters SEMI JOIN dim_parameter_merge USING (parameter_surr_key))
    USING (extracted_year, parameter_code)
GROUP BY ALL
