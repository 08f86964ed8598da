-- uses: all_readings
SELECT extracted_year, state_code, parameter_code, count(*) AS readings, count(finite_value) AS measured,
       count(qualifier) AS flagged, count(DISTINCT (state_code, county_code, site_num)) FILTER (has_site) AS sites,
       count(DISTINCT date_gmt) AS days
FROM all_readings
WHERE state_code IS NOT NULL AND date_gmt IS NOT NULL AND parameter_code IS NOT NULL
GROUP BY CUBE (extracted_year, state_code, parameter_code)
HAVING count(*) > 0
