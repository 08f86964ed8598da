-- uses: stored_rows, table_names
WITH entries AS (
    SELECT load_year, unnest((SELECT list(table_name) FROM table_names)) AS table_name
    FROM (SELECT DISTINCT load_year FROM observations)
)
SELECT load_year, table_name, count(content) AS rows_added,
       (sum(count(content)) OVER (PARTITION BY table_name ORDER BY load_year))::BIGINT AS rows_total
FROM entries LEFT JOIN stored_rows USING (load_year, table_name)
GROUP BY load_year, table_name
