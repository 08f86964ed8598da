-- Any number stands for a generated key here; only whether it is null matters.
-- uses: dim_unit_uncertainty_merge, dim_parameter_merge, dim_method_merge, dim_location_merge, dim_datetime_merge
-- uses: loaded_facts, rebuilt_readings, star_rebuild_generated_keys
-- uses: mart_reading_location_counts, mart_combined_metrics_with_date
WITH published AS (
    SELECT 'warehouse' AS layer, 'dim_unit' AS table_name, *
    FROM (SELECT surr_key AS unit_surr_key, member_value AS units_of_measure
          FROM dim_unit_uncertainty_merge WHERE table_name = 'dim_unit')
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'dim_uncertainty' AS table_name, *
    FROM (SELECT surr_key AS uncert_surr_key, member_value AS uncertainty
          FROM dim_unit_uncertainty_merge WHERE table_name = 'dim_uncertainty')
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'dim_parameter' AS table_name, *
    FROM (SELECT * EXCLUDE (load_year) FROM dim_parameter_merge)
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'dim_method' AS table_name, *
    FROM (SELECT * EXCLUDE (load_year) FROM dim_method_merge)
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'dim_location' AS table_name, *
    FROM (SELECT * EXCLUDE (load_year) FROM dim_location_merge)
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'dim_datetime' AS table_name, *
    FROM (SELECT * EXCLUDE (load_year) FROM dim_datetime_merge)
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, 'fact' AS table_name, *
    FROM (SELECT * EXCLUDE (load_year) FROM loaded_facts)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_unit' AS table_name, *
    FROM (SELECT DISTINCT 0 AS unit_surr_key, units_of_measure FROM rebuilt_readings)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_uncertainty' AS table_name, *
    FROM (SELECT DISTINCT 0 AS uncert_surr_key, uncertainty FROM rebuilt_readings)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_parameter' AS table_name, *
    FROM (SELECT DISTINCT 0 AS parameter_surr_key, parameter_code, parameter_name FROM rebuilt_readings)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_method' AS table_name, *
    FROM (SELECT DISTINCT 0 AS method_surr_key, method_code, method_type, method_name FROM rebuilt_readings)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_location' AS table_name, *
    FROM (SELECT DISTINCT 0 AS location_surr_key, state_code, county_code, site_num, latitude, longitude, state_name,
                          county_name
          FROM rebuilt_readings)
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'dim_datetime' AS table_name, *
    FROM (SELECT 0 AS date_surr_key, instant AS combined_datetime, instant::DATE AS extracted_date,
                 day(instant) AS dayOfMonth, month(instant) AS extracted_month, year(instant) AS extracted_year,
                 hour(instant) AS extracted_hour, minute(instant) AS extracted_minute,
                 second(instant) AS extracted_second
          FROM (SELECT DISTINCT combined_datetime AS instant FROM rebuilt_readings))
    UNION ALL BY NAME
    SELECT 'rebuilt' AS layer, 'fact' AS table_name, *
    FROM (SELECT fact_surr_key, sample_measurement, length(units_of_measure) AS unit_surr_key,
                 length(uncertainty) AS uncert_surr_key, parameter_code AS parameter_surr_key,
                 length(method_code) AS method_surr_key, site_num AS location_surr_key,
                 year(combined_datetime) AS date_surr_key
          FROM star_rebuild_generated_keys)
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'reading_location_counts' AS table_name, *
    FROM (FROM mart_reading_location_counts)
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'combined_metrics_with_date' AS table_name, *
    FROM (FROM mart_combined_metrics_with_date)
), declared AS (
    SELECT layer, table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('dim_unit', 'unit_surr_key units_of_measure'),
        ('dim_uncertainty', 'uncert_surr_key uncertainty'),
        ('dim_parameter', 'parameter_surr_key parameter_code parameter_name'),
        ('dim_method', 'method_surr_key method_code method_type method_name'),
        ('dim_location', 'location_surr_key state_code county_code site_num latitude longitude state_name county_name'),
        ('dim_datetime', 'date_surr_key combined_datetime extracted_date dayOfMonth extracted_month extracted_year '
                         || 'extracted_hour extracted_minute extracted_second'),
        ('fact', 'fact_surr_key sample_measurement unit_surr_key uncert_surr_key parameter_surr_key method_surr_key '
                 || 'location_surr_key date_surr_key'),
        ('reading_location_counts', 'state_name county_name latitude longitude total_readings'),
        ('combined_metrics_with_date', 'fact_surr_key sample_measurement extracted_date extracted_year extracted_month '
                                       || 'parameter_name state_name county_name')
    ) AS tables(table_name, names)
    JOIN (VALUES ('warehouse'), ('rebuilt'), ('marts')) AS layers(layer)
      ON (layer <> 'marts') = regexp_full_match(table_name, 'dim_.*|fact')
), filled AS (
    UNPIVOT (SELECT layer, table_name,
                    [count(COLUMNS(* EXCLUDE (layer, table_name))),
                     sum(length(COLUMNS(* EXCLUDE (layer, table_name))::VARCHAR))::BIGINT] AS "\0"
             FROM published GROUP BY layer, table_name)
    ON COLUMNS(* EXCLUDE (layer, table_name)) INTO NAME column_name VALUE figures
)
SELECT layer, table_name, column_name, coalesce(size, 0) AS row_count, coalesce(size - figures[1], 0) AS null_count,
       CASE WHEN regexp_matches(column_name, '_name$|^method_(code|type)|^units|^uncertainty')
                 OR column_name LIKE '%key' AND layer <> 'rebuilt' THEN coalesce(figures[2], 0) END AS text_length
FROM declared
LEFT JOIN filled USING (layer, table_name, column_name)
LEFT JOIN (SELECT layer, table_name, count(*) AS size FROM published GROUP BY ALL) USING (layer, table_name)
