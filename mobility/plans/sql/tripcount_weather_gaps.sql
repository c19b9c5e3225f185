-- uses: calendar, daily_counts
WITH readings AS (SELECT date, count(*) AS held FROM daily_weather GROUP BY ALL)
SELECT date,
       CASE WHEN daily_counts.trip_count IS NULL AND held IS NULL THEN 'no_data'
            WHEN held IS NULL THEN 'no_weather'
            WHEN daily_counts.trip_count IS NULL THEN 'no_trips'
            WHEN held > 1 THEN 'repeated_weather' END AS problem,
       coalesce(daily_counts.trip_count, 0) AS trip_count,
       coalesce(held, 0) AS weather_rows
FROM calendar LEFT JOIN daily_counts USING (date) LEFT JOIN readings USING (date)
WHERE problem IS NOT NULL
