-- The method members of each year.
-- uses: observations
SELECT sha256(concat_ws('_', method_type, method_code, method_name)) AS method_surr_key, *
FROM (SELECT DISTINCT method_code, method_type, method_name, load_year FROM observations)
