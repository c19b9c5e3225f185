SELECT load_seq, location_id, date,
       coalesce(nullif(temperature_2m_max, 'NaN'), -1) AS temperature_2m_max,
       coalesce(nullif(temperature_2m_min, 'NaN'), -1) AS temperature_2m_min,
       coalesce(nullif(temperature_2m_mean, 'NaN'), -1) AS temperature_2m_mean,
       coalesce(nullif(daylight_duration, 'NaN'), -1) AS daylight_duration,
       coalesce(nullif(sunshine_duration, 'NaN'), -1) AS sunshine_duration,
       coalesce(nullif(precipitation_sum, 'NaN'), -1) AS precipitation_sum,
       coalesce(nullif(precipitation_hours, 'NaN'), -1) AS precipitation_hours,
       coalesce(nullif(wind_speed_10m_max, 'NaN'), -1) AS wind_speed_10m_max,
       coalesce(nullif(wind_gusts_10m_max, 'NaN'), -1) AS wind_gusts_10m_max,
       CAST(len([v FOR v IN readings IF v IS NULL OR isnan(v)]) AS INT) AS filled_cells
FROM (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (load_seq, location_id, date))) AS readings
    FROM location_weather
)
