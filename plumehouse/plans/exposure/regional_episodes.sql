-- uses: exceeding_readings
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY parameter_code, date_gmt, lat_cell, lon_cell) AS cell
    FROM (SELECT DISTINCT parameter_code, date_gmt, floor(2 * latitude::DOUBLE)::INT AS lat_cell,
                          floor(2 * longitude::DOUBLE)::INT AS lon_cell
          FROM exceeding_readings
          WHERE is_placed AND date_gmt IS NOT NULL)
), touching AS MATERIALIZED (
    SELECT one.cell, other.cell AS neighbour
    FROM cells AS one JOIN cells AS other USING (parameter_code)
    WHERE abs(one.date_gmt - other.date_gmt) <= 1 AND abs(one.lat_cell - other.lat_cell) <= 1
      AND abs(one.lon_cell - other.lon_cell) <= 1
), reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell)
)
SELECT cells.* EXCLUDE (cell), earliest.date_gmt AS start_date, earliest.lat_cell AS start_lat_cell,
       earliest.lon_cell AS start_lon_cell, max(cells.date_gmt) OVER (PARTITION BY origin) AS end_date,
       count(*) OVER (PARTITION BY origin) AS cell_days
FROM cells
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
JOIN cells AS earliest ON earliest.cell = origin
