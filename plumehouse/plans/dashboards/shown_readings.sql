-- The readings that dashboards show.
-- uses: all_readings
FROM all_readings WHERE state_code IS NOT NULL AND date_gmt IS NOT NULL AND finite_value IS NOT NULL
