WITH cells AS (
    SELECT *,
           reading IS NOT NULL AND NOT isnan(reading)
               AND NOT (reading = -1 AND (no_temperatures OR name NOT LIKE 'temperature%')) AS known
    FROM (
        SELECT *,
               (temperature_2m_max = -1 AND temperature_2m_min = -1 AND temperature_2m_mean = -1)
                   IS TRUE AS no_temperatures
        FROM location_weather
        WHERE date IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (
        reading FOR name IN (COLUMNS(* EXCLUDE (load_seq, location_id, date, no_temperatures))))
)
SELECT location_id, date,
       count(DISTINCT load_seq) AS source_rows,
       arg_max(reading, load_seq) FILTER (known AND name = 'temperature_2m_max') AS temperature_2m_max,
       arg_max(reading, load_seq) FILTER (known AND name = 'temperature_2m_min') AS temperature_2m_min,
       arg_max(reading, load_seq) FILTER (known AND name = 'temperature_2m_mean') AS temperature_2m_mean,
       arg_max(reading, load_seq) FILTER (known AND name = 'daylight_duration') AS daylight_duration,
       arg_max(reading, load_seq) FILTER (known AND name = 'sunshine_duration') AS sunshine_duration,
       arg_max(reading, load_seq) FILTER (known AND name = 'precipitation_sum') AS precipitation_sum,
       arg_max(reading, load_seq) FILTER (known AND name = 'precipitation_hours') AS precipitation_hours,
       arg_max(reading, load_seq) FILTER (known AND name = 'wind_speed_10m_max') AS wind_speed_10m_max,
       arg_max(reading, load_seq) FILTER (known AND name = 'wind_gusts_10m_max') AS wind_gusts_10m_max
FROM cells
GROUP BY ALL
