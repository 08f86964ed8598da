-- uses: loaded_facts, table_names
WITH members AS (
    SELECT 'dim_unit' AS table_name, load_year, units_of_measure IS NULL AS is_added_again
    FROM (SELECT DISTINCT load_year, units_of_measure FROM observations)
    UNION ALL
    SELECT 'dim_uncertainty', load_year, uncertainty IS NULL
    FROM (SELECT DISTINCT load_year, uncertainty FROM observations)
    UNION ALL
    SELECT 'dim_datetime', load_year, combined_datetime IS NULL
    FROM (SELECT DISTINCT load_year, combined_datetime FROM observations)
    UNION ALL
    SELECT 'dim_parameter', load_year, parameter_code IS NULL FROM yearly_parameters
    UNION ALL
    SELECT 'dim_method', load_year, (method_type || method_code || method_name) IS NULL FROM yearly_methods
    UNION ALL
    SELECT 'dim_location', load_year, county_code IS NULL OR site_num IS NULL FROM yearly_locations
    UNION ALL
    SELECT 'fact', load_year, true FROM loaded_facts
), sizes AS (
    SELECT table_name, count(load_year) AS loaded, if(table_name = 'fact', 0, count(load_year)) AS kept,
           count(*) FILTER (is_added_again) AS added_again
    FROM table_names LEFT JOIN (FROM members WHERE load_year = 2020) USING (table_name)
    GROUP BY table_name
)
SELECT unnest([1, 2, 3, 4]) AS stage, table_name, unnest([0, loaded, kept, kept + added_again]) AS row_count FROM sizes
