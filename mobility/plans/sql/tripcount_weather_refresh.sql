-- uses: city_weather, daily_counts, reissued
WITH recounted AS (
    SELECT pickup_date AS date, count(*) AS trip_count
    FROM reissued
    WHERE year(pickup_date) * 100 + month(pickup_date) = file_month
    GROUP BY ALL
)
SELECT date,
       recounted.trip_count,
       daily_counts.trip_count AS previous_count,
       year(date) * 100 + month(date) IN (SELECT file_month FROM trip_deliveries) AS refreshed,
       city_weather.* EXCLUDE (load_seq, date, is_wet, no_temperatures)
FROM city_weather LEFT JOIN recounted USING (date) LEFT JOIN daily_counts USING (date)
WHERE year(date) * 100 + month(date) IN (SELECT file_month FROM reissued)
