-- The rows of the raw files, with the types of the typed feeds.
-- uses: typed_lines
SELECT * REPLACE (DATE '1970-01-01' + time_gmt::TIME AS time_gmt)
FROM (SELECT * EXCLUDE (extracted_year) FROM typed_lines)
