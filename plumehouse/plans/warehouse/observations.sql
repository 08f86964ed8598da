-- The readings that the yearly loads take.
-- uses: all_readings
SELECT * REPLACE (rounded_latitude AS latitude, rounded_longitude AS longitude), extracted_year AS load_year
FROM all_readings
WHERE state_code IS NOT NULL AND date_gmt IS NOT NULL
