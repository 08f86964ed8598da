-- uses: annual_site_means
SELECT extracted_year, parameter_code, state_code,
       (row_number() OVER (PARTITION BY extracted_year, parameter_code, state_code
                           ORDER BY mean_value DESC, county_code, site_num))::INT AS site_rank,
       county_code, site_num, readings, mean_value
FROM annual_site_means
WHERE readings >= 24
QUALIFY site_rank <= 3
