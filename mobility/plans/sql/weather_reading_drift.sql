-- uses: local_weather, newest_days
WITH days AS (
    SELECT 'stored' AS side, * EXCLUDE (load_seq) FROM local_weather
    UNION ALL BY NAME
    SELECT 'fetched' AS side, * EXCLUDE (response_id, fetched_at),
           (temperature_2m_max = -1 AND temperature_2m_min = -1 AND temperature_2m_mean = -1)
               IS TRUE AS no_temperatures
    FROM newest_days
), readings AS (
    SELECT side, location_id, date, variable,
           CASE WHEN isfinite(reading)
                 AND NOT (reading = -1 AND (no_temperatures OR variable NOT LIKE 'temperature%'))
                THEN CAST(reading AS DOUBLE) END AS reading
    FROM days
    UNPIVOT INCLUDE NULLS (
        reading FOR variable IN (COLUMNS(* EXCLUDE (side, location_id, date, no_temperatures))))
)
SELECT CAST(strftime(date, '%Y%m') AS INT) AS weather_month,
       variable,
       count(*) AS day_count,
       count(*) FILTER (a.reading <> b.reading) AS revised_days,
       count(*) FILTER (a.reading IS NULL AND b.reading IS NOT NULL) AS filled_days,
       avg(b.reading - a.reading) AS mean_change,
       max(abs(b.reading - a.reading)) AS largest_change
FROM readings AS a JOIN readings AS b USING (location_id, date, variable)
WHERE a.side = 'stored' AND b.side = 'fetched'
GROUP BY ALL
