-- The parameter members of each year.
-- uses: observations
SELECT sha256(concat_ws('_', parameter_code, parameter_name)) AS parameter_surr_key, *
FROM (SELECT DISTINCT parameter_code, parameter_name, load_year FROM observations)
