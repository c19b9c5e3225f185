-- uses: daily_counts
SELECT date, trip_count, daily_weather.* EXCLUDE (load_seq, date)
FROM daily_weather LEFT JOIN daily_counts USING (date)
WHERE date BETWEEN '2024-01-01' AND '2024-07-31'
