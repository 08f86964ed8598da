-- uses: observations
SELECT sha256(strftime(instant, '%Y-%m-%d %H:%M:%S')) AS date_surr_key, instant AS combined_datetime,
       instant::DATE AS extracted_date, day(instant)::INT AS dayOfMonth, month(instant)::INT AS extracted_month,
       year(instant)::INT AS extracted_year, hour(instant)::INT AS extracted_hour,
       minute(instant)::INT AS extracted_minute, second(instant)::INT AS extracted_second, load_year
FROM (SELECT DISTINCT combined_datetime AS instant, load_year FROM observations)
