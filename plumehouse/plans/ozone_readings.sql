-- Measured ozone readings of known sites, in ppb.
-- uses: all_readings
SELECT *, finite_value::DOUBLE * CASE units_of_measure WHEN 'ppm' THEN 1000 ELSE 1 END AS ppb
FROM all_readings
WHERE feed = 'gases' AND has_site AND parameter_code = 51040 AND units_of_measure IN ('ppb', 'ppm')
  AND finite_value IS NOT NULL
