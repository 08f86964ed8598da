-- uses: ozone_8h_daily_max
SELECT *, CASE WHEN count(*) OVER three_years = 3 THEN avg(fourth_highest_ppb) OVER three_years END AS three_year_ppb
FROM (SELECT state_code, county_code, site_num, year(date_gmt)::INT AS extracted_year, count(*)::INT AS days,
             max(max_8h_ppb, 4)[4] AS fourth_highest_ppb
      FROM ozone_8h_daily_max
      GROUP BY ALL)
WHERE days >= 4
WINDOW three_years AS (PARTITION BY state_code, county_code, site_num ORDER BY extracted_year RANGE 2 PRECEDING)
