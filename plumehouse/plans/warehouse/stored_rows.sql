-- Every row of the seven tables after all yearly loads, as its key and the text of its other columns.
-- uses: dim_unit_uncertainty_merge, dim_parameter_merge, dim_method_merge, dim_location_merge, dim_datetime_merge
-- uses: loaded_facts
SELECT table_name, surr_key, load_year, [member_value]::VARCHAR AS content FROM dim_unit_uncertainty_merge
UNION ALL
SELECT 'dim_parameter', parameter_surr_key, load_year, (parameter_code, parameter_name)::VARCHAR
FROM dim_parameter_merge
UNION ALL
SELECT 'dim_method', method_surr_key, load_year, (method_code, method_type, method_name)::VARCHAR FROM dim_method_merge
UNION ALL
SELECT 'dim_location', location_surr_key, load_year,
       (state_code, county_code, site_num, latitude, longitude, state_name, county_name)::VARCHAR
FROM dim_location_merge
UNION ALL
SELECT 'dim_datetime', date_surr_key, load_year, [combined_datetime]::VARCHAR FROM dim_datetime_merge
UNION ALL
SELECT 'fact', fact_surr_key, load_year,
       (if(sample_measurement = 0, 0, sample_measurement), unit_surr_key, uncert_surr_key, parameter_surr_key,
        method_surr_key, location_surr_key, date_surr_key)::VARCHAR
FROM loaded_facts
