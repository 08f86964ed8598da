SELECT feed, state_code, county_code, site_num, parameter_code, poc,
       date_gmt + date_trunc('second', time_gmt)::TIME AS combined_datetime, revision_id, sample_measurement,
       units_of_measure, date_of_last_change, count(*) OVER reading AS versions_seen
FROM revised_readings
WHERE COLUMNS(['state_code', 'county_code', 'site_num', 'parameter_code', 'poc', 'date_gmt', 'time_gmt']) IS NOT NULL
WINDOW reading AS (PARTITION BY feed, state_code, county_code, site_num, parameter_code, poc, combined_datetime)
QUALIFY row_number() OVER (reading ORDER BY date_of_last_change DESC, revision_id DESC) = 1
