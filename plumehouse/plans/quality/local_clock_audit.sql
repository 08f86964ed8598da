-- uses: local_readings
SELECT *,
       offset_seconds IS NOT NULL AND row_number() OVER (
           PARTITION BY state_code, county_code, site_num
           ORDER BY offset_seconds IS NULL, row_count DESC, offset_seconds
       ) = 1 AS is_usual
FROM (SELECT state_code, county_code, site_num,
             date_diff('second', combined_datetime, local_datetime) AS offset_seconds,
             count(*) AS row_count, min(date_gmt) AS first_date, max(date_gmt) AS last_date
      FROM local_readings
      WHERE has_site AND combined_datetime IS NOT NULL
      GROUP BY ALL)
