-- uses: strict_versions
SELECT table_name, surr_key, count(*) AS facts
FROM (SELECT unnest(['dim_unit', 'dim_uncertainty', 'dim_parameter', 'dim_method', 'dim_location', 'dim_datetime'])
                 AS table_name,
             unnest([unit_surr_key, uncert_surr_key, parameter_surr_key, method_surr_key, location_surr_key,
                     date_surr_key]) AS surr_key
      FROM strict_versions)
GROUP BY ALL
