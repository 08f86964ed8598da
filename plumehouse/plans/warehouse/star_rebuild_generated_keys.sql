-- The values of fact_surr_key are open; they only have to be unique.
-- uses: rebuilt_readings as enriched
SELECT row_number() OVER () AS fact_surr_key, sample_measurement, places.*, parameters.*, methods.*,
       units_of_measure, uncertainty, combined_datetime
FROM enriched
LEFT JOIN (SELECT DISTINCT state_code, county_code, site_num, latitude, longitude, state_name, county_name
           FROM enriched) AS places
       ON places.state_code = enriched.state_code AND places.county_code = enriched.county_code
      AND places.site_num = enriched.site_num
LEFT JOIN (SELECT DISTINCT parameter_code, parameter_name FROM enriched) AS parameters
       ON parameters.parameter_code = enriched.parameter_code
LEFT JOIN (SELECT DISTINCT method_type, method_code, method_name FROM enriched) AS methods
       ON methods.method_code = enriched.method_code
