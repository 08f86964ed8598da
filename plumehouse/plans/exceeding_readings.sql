-- Gas readings above their limit.
-- uses: all_readings
SELECT *, finite_value::DOUBLE / hourly_limit::DOUBLE AS ratio
FROM all_readings JOIN gas_limits USING (parameter_code, units_of_measure)
WHERE feed = 'gases' AND hourly_limit > 0 AND finite_value > hourly_limit
