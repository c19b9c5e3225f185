-- uses: local_weather
SELECT location_id, date,
       CASE WHEN isfinite(temperature_2m_max) THEN temperature_2m_max END AS temperature_2m_max,
       CASE WHEN isfinite(temperature_2m_min) THEN temperature_2m_min END AS temperature_2m_min,
       CASE WHEN isfinite(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
       CASE WHEN isfinite(daylight_duration) THEN daylight_duration END AS daylight_duration,
       CASE WHEN isfinite(sunshine_duration) THEN sunshine_duration END AS sunshine_duration,
       CASE WHEN isfinite(precipitation_sum) THEN precipitation_sum END AS precipitation_sum,
       CASE WHEN isfinite(precipitation_hours) THEN precipitation_hours END AS precipitation_hours,
       CASE WHEN isfinite(wind_speed_10m_max) THEN wind_speed_10m_max END AS wind_speed_10m_max,
       CASE WHEN isfinite(wind_gusts_10m_max) THEN wind_gusts_10m_max END AS wind_gusts_10m_max
FROM local_weather
