-- uses: zone_counts, daily_counts, city_weather
WITH readings AS (
    SELECT date, variable,
           CASE WHEN isfinite(reading)
                 AND NOT (reading = -1 AND (no_temperatures OR variable NOT LIKE 'temperature%'))
                THEN CAST(reading AS DOUBLE) END AS reading,
           unnest((SELECT list(DISTINCT pulocationid) FROM zone_counts)) AS pulocationid
    FROM (SELECT * EXCLUDE (trip_count, load_seq, is_wet) FROM daily_counts LEFT JOIN city_weather USING (date))
    UNPIVOT INCLUDE NULLS (reading FOR variable IN (COLUMNS(* EXCLUDE (date, no_temperatures))))
), pairs AS (
    SELECT *, CASE WHEN reading IS NOT NULL THEN coalesce(trip_count, 0) END AS pickups
    FROM readings LEFT JOIN zone_counts USING (pulocationid, date)
)
SELECT pulocationid, variable,
       CAST(count(reading) AS INT) AS day_count,
       CASE WHEN min(reading) < max(reading) AND min(pickups) < max(pickups)
            THEN corr(pickups, reading) END AS correlation
FROM pairs
GROUP BY ALL
