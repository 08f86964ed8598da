-- The data lines of the feed files as typed rows, with where they come from.
-- uses: line_cells
SELECT feed, TRY_CAST(cells[1] AS INT) AS state_code, TRY_CAST(cells[2] AS INT) AS county_code,
       TRY_CAST(cells[3] AS BIGINT) AS site_num, TRY_CAST(cells[4] AS INT) AS parameter_code, cells[5] AS poc,
       TRY_CAST(cells[6] AS FLOAT) AS latitude, TRY_CAST(cells[7] AS FLOAT) AS longitude, cells[8] AS datum,
       cells[9] AS parameter_name, cells[10] AS date_local, cells[11] AS time_local,
       try_strptime(cells[12], '%Y-%m-%d')::DATE AS date_gmt,
       CASE WHEN regexp_full_match(cells[13], '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN left(cells[13] || ':00', 8) END AS time_gmt,
       TRY_CAST(cells[14] AS FLOAT) AS sample_measurement, cells[15] AS units_of_measure, cells[16] AS mdl,
       cells[17] AS uncertainty, cells[18] AS qualifier, cells[19] AS method_type, cells[20] AS method_code,
       cells[21] AS method_name, cells[22] AS state_name, cells[23] AS county_name,
       cells[24] AS date_of_last_change, year(date_gmt)::INT AS extracted_year, file_path, line_no
FROM line_cells
