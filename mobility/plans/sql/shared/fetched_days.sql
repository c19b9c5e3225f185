-- uses: responses
-- One row per sound response and day.
SELECT response_id, location_id, fetched_at,
       DATE '1970-01-01'
           + CAST(floor((start_epoch + coalesce(utc_offset_s, -14400)) / 86400) + i - 1 AS INT) AS date,
       nullif(variables[1][i], 'NaN') AS temperature_2m_max,
       nullif(variables[2][i], 'NaN') AS temperature_2m_min,
       nullif(variables[3][i], 'NaN') AS temperature_2m_mean,
       nullif(variables[4][i], 'NaN') AS daylight_duration,
       nullif(variables[5][i], 'NaN') AS sunshine_duration,
       nullif(variables[6][i], 'NaN') AS precipitation_sum,
       nullif(variables[7][i], 'NaN') AS precipitation_hours,
       nullif(variables[8][i], 'NaN') AS wind_speed_10m_max,
       nullif(variables[9][i], 'NaN') AS wind_gusts_10m_max
FROM (SELECT *, generate_subscripts(variables[1], 1) AS i FROM responses WHERE reason IS NULL)
