-- uses: line_cells, declared_columns
WITH each_cell AS (
    SELECT file_path, line_no, line_text, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM line_cells
    WHERE len(cells) = 24
), verdicts AS (
    SELECT *,
           CASE WHEN cell IS NULL THEN place NOT IN (1, 2, 3, 4, 6, 7, 9, 12, 13, 22, 23)
                WHEN place IN (1, 2, 4) THEN regexp_full_match(cell, '\d+') AND TRY_CAST(cell AS INT) IS NOT NULL
                WHEN place = 3 THEN regexp_full_match(cell, '\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
                WHEN place IN (6, 7, 14) THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                WHEN place = 12 THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND TRY_CAST(cell AS DATE) IS NOT NULL
                WHEN place = 13 THEN regexp_full_match(cell, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                ELSE true END AS is_good
    FROM each_cell
)
SELECT file_path, line_no, 'cell_count' AS reason, NULL AS bad_column, line_text FROM line_cells WHERE len(cells) <> 24
UNION ALL
SELECT file_path, line_no, if(cell IS NULL, 'missing', 'unparsable'), (FROM declared_columns)[place], line_text
FROM verdicts
WHERE NOT is_good
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY place) = 1
