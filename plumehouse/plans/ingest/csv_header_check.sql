-- uses: declared_columns
WITH files AS (
    SELECT file_path, coalesce(max(line_text) FILTER (line_no = 1), '') AS header_text,
           count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM feed_lines
    WHERE regexp_full_match(file_path, '[^/]+/(gases|met)/[^/]+')
    GROUP BY ALL
), headers AS (
    SELECT *, (FROM declared_columns) AS declared,
           split(replace(lower(replace(regexp_replace(header_text, '^\x{FEFF}', ''), '"', '')), ' ', '_'), ',') AS found
    FROM files
)
SELECT file_path, split_part(file_path, '/', 2) AS feed, len(found)::INT AS header_cells,
       list_min([place FOR place IN range(1, 26) IF found[place] IS DISTINCT FROM declared[place]])::INT
           AS first_mismatch,
       first_mismatch IS NULL AS header_ok, data_lines
FROM headers
