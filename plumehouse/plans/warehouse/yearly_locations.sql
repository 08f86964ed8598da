-- The location members of each year.
-- uses: observations_enriched
SELECT sha256(concat_ws('_', state_code, county_code, site_num)) AS location_surr_key, *
FROM (SELECT DISTINCT state_code, county_code, site_num, latitude, longitude, state_name, county_name,
                      extracted_year AS load_year
      FROM observations_enriched)
