-- uses: all_readings
WITH days AS (
    SELECT state_code, county_code, site_num, parameter_code, poc, date_gmt, method_code
    FROM all_readings
    WHERE has_site AND COLUMNS(['parameter_code', 'poc', 'date_gmt', 'method_code']) IS NOT NULL
    GROUP BY state_code, county_code, site_num, parameter_code, poc, date_gmt, method_code
    QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_gmt
                               ORDER BY count(*) DESC, method_code) = 1
), starts AS (
    SELECT * RENAME (date_gmt AS first_date)
    FROM days
    QUALIFY method_code IS DISTINCT FROM lag(method_code) OVER (
        PARTITION BY state_code, county_code, site_num, parameter_code, poc ORDER BY date_gmt)
)
SELECT state_code, county_code, site_num, parameter_code, poc,
       row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_code, poc
                          ORDER BY first_date)::INT AS spell_no,
       days.method_code, first_date, max(days.date_gmt) AS last_date, count(*) AS days
FROM days
ASOF JOIN (SELECT *, first_date AS date_gmt FROM starts)
    USING (state_code, county_code, site_num, parameter_code, poc, date_gmt)
GROUP BY state_code, county_code, site_num, parameter_code, poc, days.method_code, first_date
