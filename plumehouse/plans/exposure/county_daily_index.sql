-- uses: all_readings
WITH scores AS (
    SELECT *, index_low + (index_high - index_low) * (finite_value::DOUBLE - value_low::DOUBLE)
                          / (value_high::DOUBLE - value_low::DOUBLE) AS score
    FROM all_readings JOIN index_bands USING (parameter_code, units_of_measure)
    WHERE feed = 'gases' AND state_code IS NOT NULL AND county_code IS NOT NULL AND date_gmt IS NOT NULL
      AND value_low <= finite_value AND finite_value < value_high
)
SELECT state_code, county_code, date_gmt, max(score) AS index_value,
       first(scores.parameter_code ORDER BY score DESC, scores.parameter_code) AS parameter_code,
       first(scores.category ORDER BY score DESC, scores.parameter_code, scores.category) AS category,
       count(DISTINCT scores.parameter_code)::INT AS gases
FROM scores
GROUP BY ALL
