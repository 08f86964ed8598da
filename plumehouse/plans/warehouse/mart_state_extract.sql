-- uses: mart_combined_metrics_with_date
FROM mart_combined_metrics_with_date
WHERE state_name = (SELECT state_name FROM mart_combined_metrics_with_date WHERE state_name IS NOT NULL
                    GROUP BY state_name ORDER BY count(*) DESC, state_name LIMIT 1)
