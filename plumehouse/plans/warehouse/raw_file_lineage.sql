-- uses: parsed_feed_rows as feed_rows, observations, settled_pairs, yearly_locations, yearly_parameters, yearly_methods
-- uses: dim_parameter_merge, dim_location_merge
SELECT file_path, extracted_year, month(date_gmt)::INT AS extracted_month, stored.parameter_name,
       count(DISTINCT line_no) AS source_lines, count(*) AS mart_rows
FROM observations
JOIN settled_pairs USING (load_year, state_code, county_code, site_num)
JOIN yearly_locations USING (load_year, state_code, county_code, site_num)
JOIN yearly_parameters USING (load_year, parameter_code)
LEFT JOIN yearly_methods USING (load_year, method_code)
JOIN dim_parameter_merge AS stored USING (parameter_surr_key)
JOIN dim_location_merge USING (location_surr_key)
WHERE combined_datetime IS NOT NULL
GROUP BY ALL
