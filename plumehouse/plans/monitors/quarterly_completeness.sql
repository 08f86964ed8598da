-- uses: daily_monitor_summary
WITH days AS (
    SELECT *, date_trunc('quarter', date_gmt)::DATE AS quarter_start FROM daily_monitor_summary
), quarters AS (
    SELECT * EXCLUDE (span), unnest(span)::DATE AS quarter_start
    FROM (SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure,
                 generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH) AS span
          FROM days
          GROUP BY ALL)
)
SELECT state_code, county_code, site_num, parameter_code, poc, units_of_measure, quarter_start,
       coalesce(sum(hours), 0)::BIGINT AS hours, count(*) FILTER (complete) AS complete_days,
       complete_days / ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS completeness,
       completeness >= 0.75 AS sufficient
FROM quarters
LEFT JOIN days USING (state_code, county_code, site_num, parameter_code, poc, units_of_measure, quarter_start)
GROUP BY state_code, county_code, site_num, parameter_code, poc, units_of_measure, quarter_start
