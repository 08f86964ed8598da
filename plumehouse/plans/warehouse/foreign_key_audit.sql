-- uses: stored_rows, table_names
WITH foreign_keys AS (
    SELECT unnest(['dim_unit', 'dim_uncertainty', 'dim_parameter', 'dim_method', 'dim_location', 'dim_datetime'])
               AS table_name,
           unnest([unit_surr_key, uncert_surr_key, parameter_surr_key, method_surr_key, location_surr_key,
                   date_surr_key]) AS surr_key,
           load_year
    FROM loaded_facts
), members AS (
    SELECT table_name, surr_key, count(*) AS bearers FROM stored_rows WHERE table_name <> 'fact' GROUP BY ALL
)
SELECT table_name, count(load_year) FILTER (surr_key IS NULL) AS null_facts,
       count(surr_key) FILTER (bearers IS NULL) AS orphan_facts, count(*) FILTER (bearers = 1) AS resolved_facts,
       count(*) FILTER (bearers > 1) AS ambiguous_facts,
       count(DISTINCT surr_key) FILTER (bearers IS NULL) AS orphan_keys
FROM table_names LEFT JOIN foreign_keys USING (table_name) LEFT JOIN members USING (table_name, surr_key)
WHERE table_name <> 'fact'
GROUP BY ALL
