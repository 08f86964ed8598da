-- uses: all_readings
SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure, combined_datetime, sample_measurement,
       base_unit, (finite_value::DOUBLE + shift) * factor AS base_value,
       CASE WHEN base_unit IS NULL THEN 'unknown_unit' WHEN finite_value IS NULL THEN 'no_value' ELSE 'ok' END AS status
FROM all_readings LEFT JOIN unit_conversions USING (units_of_measure)
WHERE state_code IS NOT NULL
