WITH cells AS (
    SELECT line_id, location_id, name, trim(cell, ' ') AS cell
    FROM (SELECT * FROM weather_csv WHERE date IS DISTINCT FROM 'date')
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (line_id, location_id))))
), typed AS (
    SELECT *,
           CASE WHEN name = 'date' AND regexp_full_match(cell, '(?s)\d{4}-\d\d-\d\d([ T].+)?')
                THEN try_cast(cell[:10] AS DATE) END AS day,
           CASE WHEN name <> 'date' AND isfinite(try_cast(cell AS FLOAT))
                 AND regexp_full_match(cell, '[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?')
                THEN try_cast(cell AS FLOAT) END AS number
    FROM cells
)
SELECT line_id, location_id,
       max(day) AS date,
       max(number) FILTER (name = 'temperature_2m_max') AS temperature_2m_max,
       max(number) FILTER (name = 'temperature_2m_min') AS temperature_2m_min,
       max(number) FILTER (name = 'temperature_2m_mean') AS temperature_2m_mean,
       max(number) FILTER (name = 'daylight_duration') AS daylight_duration,
       max(number) FILTER (name = 'sunshine_duration') AS sunshine_duration,
       max(number) FILTER (name = 'precipitation_sum') AS precipitation_sum,
       max(number) FILTER (name = 'precipitation_hours') AS precipitation_hours,
       max(number) FILTER (name = 'wind_speed_10m_max') AS wind_speed_10m_max,
       max(number) FILTER (name = 'wind_gusts_10m_max') AS wind_gusts_10m_max,
       CAST(count(*) FILTER (cell <> '' AND day IS NULL AND number IS NULL) AS INT) AS bad_cells
FROM typed
GROUP BY ALL
