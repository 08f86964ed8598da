-- uses: feed_rows
SELECT kind, code, label, count(*) AS row_count, min(date_gmt) AS first_date, max(date_gmt) AS last_date
FROM (SELECT date_gmt, unnest(['state', 'county', 'parameter', 'method']) AS kind,
             unnest([state_code::VARCHAR, state_code || '_' || county_code, parameter_code::VARCHAR,
                     method_code]) AS code,
             unnest([state_name, county_name, parameter_name, method_name]) AS label
      FROM feed_rows)
WHERE code IS NOT NULL
GROUP BY kind, code, label
QUALIFY count(*) OVER (PARTITION BY kind, code) > 1
