-- Measured readings of known sites, parameters and dates, in base units.
-- uses: all_readings
SELECT *, (finite_value::DOUBLE + shift) * factor AS base_value
FROM all_readings JOIN unit_conversions USING (units_of_measure)
WHERE has_site AND parameter_code IS NOT NULL AND date_gmt IS NOT NULL AND finite_value IS NOT NULL
