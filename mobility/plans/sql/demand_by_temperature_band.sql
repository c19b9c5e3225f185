-- uses: daily_counts, city_weather
SELECT CAST(floor(CAST(temperature_2m_mean AS DOUBLE) / 5) * 5 AS BIGINT) AS band_start,
       is_wet,
       CAST(count(*) AS INT) AS day_count,
       avg(trip_count) AS mean_trips,
       min(trip_count) AS fewest_trips,
       max(trip_count) AS most_trips
FROM daily_counts JOIN city_weather USING (date)
WHERE is_wet IS NOT NULL AND isfinite(temperature_2m_mean) AND NOT no_temperatures
GROUP BY ALL
