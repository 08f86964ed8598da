-- uses: stored_rows, table_names
SELECT table_name, count(content) AS rows_after_restart, count(content) AS rows_after_rerun,
       count(DISTINCT surr_key) AS distinct_keys
FROM table_names LEFT JOIN stored_rows USING (table_name)
GROUP BY ALL
