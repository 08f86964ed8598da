-- The rows of both typed feeds.
SELECT 'gases' AS feed, * FROM gas_readings UNION ALL BY NAME SELECT 'met' AS feed, * FROM met_readings
