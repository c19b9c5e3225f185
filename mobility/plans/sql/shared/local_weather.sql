-- The last loaded row of each location and date.
SELECT *,
       (temperature_2m_max = -1 AND temperature_2m_min = -1 AND temperature_2m_mean = -1) IS TRUE
           AS no_temperatures
FROM location_weather
WHERE date IS NOT NULL
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY location_id, date)
