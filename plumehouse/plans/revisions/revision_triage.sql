-- uses: ranked_versions
WITH revisions AS (
    SELECT *, date_gmt + date_trunc('second', time_gmt)::TIME AS combined_datetime FROM revised_readings
)
SELECT feed, year(date_gmt)::INT AS extracted_year,
       CASE WHEN state_code IS NULL OR county_code IS NULL OR site_num IS NULL OR parameter_code IS NULL
              OR poc IS NULL OR combined_datetime IS NULL THEN 'no_key'
            WHEN held.wins_in_feeds IS NULL THEN 'new_reading'
            WHEN sent.date_of_last_change < held.date_of_last_change
              OR sent.date_of_last_change IS NULL AND held.date_of_last_change IS NOT NULL THEN 'stale'
            WHEN sent.sample_measurement IS NOT DISTINCT FROM held.sample_measurement
             AND sent.units_of_measure IS NOT DISTINCT FROM held.units_of_measure THEN 'resend'
            WHEN sent.sample_measurement IS NULL THEN 'withdrawal'
            ELSE 'correction' END AS kind,
       count(*) AS revisions,
       max(abs(sent.sample_measurement::DOUBLE - held.sample_measurement::DOUBLE)) FILTER (
           isfinite(sent.sample_measurement) AND isfinite(held.sample_measurement)
           AND sent.units_of_measure IS NOT DISTINCT FROM held.units_of_measure) AS max_change
FROM revisions AS sent
LEFT JOIN (FROM ranked_versions WHERE wins_in_feeds) AS held
    USING (feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime)
GROUP BY ALL
