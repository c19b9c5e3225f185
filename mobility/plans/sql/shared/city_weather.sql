-- The last loaded row of each date, and whether the day was wet.
SELECT *,
       CASE WHEN isfinite(precipitation_sum) AND precipitation_sum >= 0
            THEN precipitation_sum >= 1 END AS is_wet,
       (temperature_2m_max = -1 AND temperature_2m_min = -1 AND temperature_2m_mean = -1) IS TRUE
           AS no_temperatures
FROM daily_weather
WHERE date IS NOT NULL
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY date)
