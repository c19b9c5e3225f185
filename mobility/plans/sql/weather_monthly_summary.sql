-- uses: local_weather
WITH readings AS (
    SELECT *,
           CAST(year(date) * 100 + month(date) AS INT) AS weather_month,
           CASE WHEN isfinite(precipitation_sum) AND precipitation_sum >= 0
                THEN CAST(precipitation_sum AS DOUBLE) END AS rain
    FROM local_weather
), wet AS (
    SELECT *, day(date) - row_number() OVER (PARTITION BY location_id, weather_month ORDER BY date) AS spell
    FROM readings
    WHERE rain >= 1
), spells AS (
    SELECT location_id, weather_month, max(length) AS longest
    FROM (SELECT location_id, weather_month, spell, count(*) AS length FROM wet GROUP BY ALL)
    GROUP BY ALL
)
SELECT location_id, weather_month,
       CAST(count(*) AS INT) AS day_count,
       min(temperature_2m_min) FILTER (isfinite(temperature_2m_min) AND NOT no_temperatures) AS lowest,
       max(temperature_2m_max) FILTER (isfinite(temperature_2m_max) AND NOT no_temperatures) AS highest,
       sum(rain) AS rain_total,
       CAST(count(*) FILTER (rain >= 1) AS INT) AS wet_days,
       CAST(coalesce(max(longest), 0) AS INT) AS longest_wet_spell
FROM readings LEFT JOIN spells USING (location_id, weather_month)
GROUP BY ALL
