-- The facts of all years: enriched observations joined to the members of their own year.
-- uses: observations_enriched, yearly_locations, yearly_parameters, yearly_methods
SELECT sha256(concat_ws('_', state_code, county_code, site_num, units_of_measure, parameter_code,
                        coalesce(uncertainty, 'NULL'), time_text, method_code)) AS fact_surr_key,
       sample_measurement, sha256(units_of_measure) AS unit_surr_key, sha256(uncertainty) AS uncert_surr_key,
       parameter_surr_key, method_surr_key, location_surr_key, sha256(time_text) AS date_surr_key, load_year
FROM (SELECT *, extracted_year AS load_year, strftime(combined_datetime, '%Y-%m-%d %H:%M:%S') AS time_text
      FROM observations_enriched)
LEFT JOIN yearly_locations USING (load_year, state_code, county_code, site_num)
LEFT JOIN yearly_parameters USING (load_year, parameter_code)
LEFT JOIN yearly_methods USING (load_year, method_code)
