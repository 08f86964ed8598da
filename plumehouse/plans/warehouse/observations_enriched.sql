-- uses: observations, settled_pairs
SELECT state_code, county_code, site_num, parameter_code, parameter_name, sample_measurement, units_of_measure,
       uncertainty, method_type, method_code, method_name, state_name, county_name, extracted_year,
       combined_datetime, settled_pairs.latitude, settled_pairs.longitude
FROM observations LEFT JOIN settled_pairs USING (load_year, state_code, county_code, site_num)
