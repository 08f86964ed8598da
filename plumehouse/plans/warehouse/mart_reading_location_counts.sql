-- uses: loaded_facts, dim_location_merge
SELECT state_name, county_name, latitude, longitude, count(*) AS total_readings
FROM loaded_facts JOIN dim_location_merge USING (location_surr_key)
WHERE latitude <> 0 AND longitude <> 0
GROUP BY ALL
