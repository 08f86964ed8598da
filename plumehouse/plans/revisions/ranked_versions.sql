-- Every version of a reading that has a key, ranked among all versions and among those of the same origin.
-- uses: feed_rows
WITH versions AS (
    SELECT feed, state_code, county_code, site_num, parameter_code, poc,
           date_gmt + date_trunc('second', time_gmt)::TIME AS combined_datetime,
           sample_measurement, units_of_measure, date_of_last_change, revision_id
    FROM (FROM feed_rows UNION ALL BY NAME FROM revised_readings)
    WHERE COLUMNS(['state_code', 'county_code', 'site_num', 'parameter_code', 'poc', 'date_gmt', 'time_gmt'])
          IS NOT NULL
), ranked AS (
    SELECT *, (feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime) AS reading,
           row_number() OVER (PARTITION BY reading ORDER BY date_of_last_change DESC, revision_id DESC,
                                                            sample_measurement DESC, units_of_measure DESC) AS place
    FROM versions
)
SELECT * EXCLUDE (reading, place), place = 1 AS wins,
       place = min(place) FILTER (revision_id IS NULL) OVER (PARTITION BY reading) AS wins_in_feeds,
       bool_or(place = 1 AND revision_id IS NOT NULL) OVER (PARTITION BY reading) AS is_revised
FROM ranked
