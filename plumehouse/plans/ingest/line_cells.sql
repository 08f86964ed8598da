-- The data lines of the feed files, split into cells. An empty cell is null.
SELECT *, split_part(file_path, '/', 2) AS feed,
       [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM feed_lines
WHERE regexp_full_match(file_path, '[^/]+/(gases|met)/[^/]+') AND line_no <> 1 AND trim(line_text, ' ') <> ''
