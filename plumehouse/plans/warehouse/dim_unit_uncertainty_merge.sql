-- uses: observations
WITH members AS (
    SELECT 'dim_unit' AS table_name, sha256(units_of_measure) AS surr_key, units_of_measure AS member_value, load_year
    FROM observations
    UNION
    SELECT 'dim_uncertainty', sha256(coalesce(uncertainty, 'NULL')), uncertainty, load_year FROM observations
)
FROM members
QUALIFY member_value IS NULL OR load_year = min(load_year) OVER (PARTITION BY table_name, member_value)
