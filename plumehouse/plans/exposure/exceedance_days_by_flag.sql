-- uses: exceeding_readings
SELECT state_code, county_code, site_num, parameter_code, extracted_year,
       count(DISTINCT date_gmt)::INT AS exceedance_days,
       count(DISTINCT date_gmt) FILTER (qualifier IS NULL OR qualifier NOT IN ('SU', 'MT'))::INT AS valid_days,
       count(DISTINCT date_gmt) FILTER (qualifier IS NULL OR qualifier NOT IN ('SU', 'MT', 'EV'))::INT
           AS attributable_days,
       max(ratio) FILTER (qualifier IS NULL OR qualifier NOT IN ('SU', 'MT', 'EV')) AS attributable_peak_ratio
FROM exceeding_readings
WHERE has_site AND date_gmt IS NOT NULL
GROUP BY ALL
