-- uses: annual_site_means
SELECT state_code, parameter_code, later.extracted_year, count(*) AS paired_sites, avg(later.mean_value) AS mean_value,
       avg(earlier.mean_value) AS previous_mean,
       CASE WHEN avg(earlier.mean_value) > 0 THEN avg(later.mean_value) / avg(earlier.mean_value) END AS ratio
FROM annual_site_means AS later
JOIN annual_site_means AS earlier USING (state_code, county_code, site_num, parameter_code)
WHERE earlier.extracted_year = later.extracted_year - 1
GROUP BY ALL
