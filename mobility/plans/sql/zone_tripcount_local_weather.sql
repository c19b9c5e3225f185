-- uses: local_weather, calendar, zone_counts
SELECT zone_id, calendar.date, location_id, trip_count,
       nullif(temperature_2m_max, 'NaN') AS temperature_2m_max,
       nullif(temperature_2m_min, 'NaN') AS temperature_2m_min,
       nullif(temperature_2m_mean, 'NaN') AS temperature_2m_mean,
       nullif(daylight_duration, 'NaN') AS daylight_duration,
       nullif(sunshine_duration, 'NaN') AS sunshine_duration,
       nullif(precipitation_sum, 'NaN') AS precipitation_sum,
       nullif(precipitation_hours, 'NaN') AS precipitation_hours,
       nullif(wind_speed_10m_max, 'NaN') AS wind_speed_10m_max,
       nullif(wind_gusts_10m_max, 'NaN') AS wind_gusts_10m_max
FROM zones
JOIN local_weather USING (location_id)
JOIN calendar USING (date)
LEFT JOIN zone_counts ON pulocationid = zone_id AND zone_counts.date = calendar.date
