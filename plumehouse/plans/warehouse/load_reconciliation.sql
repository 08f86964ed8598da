-- uses: loaded_facts
WITH located AS (
    SELECT load_year, parameter_code
    FROM (SELECT *, extracted_year AS load_year FROM observations_enriched)
    LEFT JOIN yearly_locations USING (load_year, state_code, county_code, site_num)
), steps AS (
    SELECT extracted_year, 1 AS step FROM all_readings
    UNION ALL SELECT load_year, 2 FROM observations
    UNION ALL SELECT extracted_year, 3 FROM observations_enriched
    UNION ALL SELECT load_year, 4 FROM located
    UNION ALL SELECT load_year, 5 FROM located LEFT JOIN yearly_parameters USING (load_year, parameter_code)
    UNION ALL SELECT load_year, 6 FROM loaded_facts
)
SELECT extracted_year, count(*) FILTER (step = 1) AS rows_read, count(*) FILTER (step = 2) AS rows_kept,
       count(*) FILTER (step = 3) AS after_coordinates, count(*) FILTER (step = 4) AS after_location,
       count(*) FILTER (step = 5) AS after_parameter, count(*) FILTER (step = 6) AS fact_rows
FROM steps
GROUP BY ALL
