-- The rows of both typed feeds, with the derived values that most definitions need.
-- uses: feed_rows
SELECT *,
       year(date_gmt)::INT AS extracted_year,
       date_gmt + date_trunc('second', time_gmt)::TIME AS combined_datetime,
       date_gmt + date_trunc('hour', time_gmt)::TIME AS hour_start,
       CASE WHEN isfinite(sample_measurement) THEN sample_measurement END AS finite_value,
       state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL AS has_site,
       round(latitude::DOUBLE, 5)::FLOAT AS rounded_latitude,
       round(longitude::DOUBLE, 5)::FLOAT AS rounded_longitude,
       coalesce(latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS is_placed
FROM feed_rows
