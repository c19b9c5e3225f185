-- uses: city_weather, newest_days, daily_counts
WITH weather AS (
    SELECT false AS caught_up, * EXCLUDE (load_seq, is_wet, no_temperatures) FROM city_weather
    UNION ALL
    SELECT true, date, coalesce(COLUMNS(* EXCLUDE (response_id, location_id, fetched_at, date)), -1)
    FROM newest_days ANTI JOIN daily_weather USING (date)
    WHERE location_id = 1
)
SELECT date, caught_up, trip_count, weather.* EXCLUDE (caught_up, date)
FROM weather LEFT JOIN daily_counts USING (date)
WHERE date BETWEEN '2024-01-01' AND '2024-07-31'
