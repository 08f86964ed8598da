-- uses: all_readings
SELECT row_number() OVER (ORDER BY combined_datetime, state_code, county_code, site_num, parameter_code, poc,
                                   units_of_measure, sample_measurement) AS row_no,
       combined_datetime, state_code, county_code, site_num, parameter_code, poc, units_of_measure, sample_measurement
FROM all_readings
WHERE state_code IS NOT NULL
