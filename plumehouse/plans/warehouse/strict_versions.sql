-- Every reading with a full timestamp, with the keys that mark nulls.
-- uses: observations
WITH marked AS (
    SELECT sample_measurement, date_of_last_change, extracted_year, state_code,
           strftime(combined_datetime, '%Y-%m-%d %H:%M:%S') AS time_text,
           coalesce(COLUMNS(['county_code', 'site_num', 'units_of_measure', 'parameter_code', 'parameter_name', 'poc',
                             'uncertainty', 'method_type', 'method_code', 'method_name'])::VARCHAR, 'NULL') AS "\0"
    FROM observations
    WHERE combined_datetime IS NOT NULL
)
SELECT sha256(concat_ws('_', state_code, county_code, site_num, units_of_measure, parameter_code, uncertainty,
                        time_text, method_code, poc)) AS fact_surr_key,
       sample_measurement, sha256(units_of_measure) AS unit_surr_key, sha256(uncertainty) AS uncert_surr_key,
       sha256(concat_ws('_', parameter_code, parameter_name)) AS parameter_surr_key,
       sha256(concat_ws('_', method_type, method_code, method_name)) AS method_surr_key,
       sha256(concat_ws('_', state_code, county_code, site_num)) AS location_surr_key,
       sha256(time_text) AS date_surr_key, extracted_year, state_code, date_of_last_change
FROM marked
