-- uses: city_weather, calendar, daily_counts
SELECT date, trip_count, city_weather.* EXCLUDE (load_seq, date, is_wet, no_temperatures)
FROM city_weather JOIN calendar USING (date) LEFT JOIN daily_counts USING (date)
