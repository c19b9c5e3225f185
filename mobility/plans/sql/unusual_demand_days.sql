-- uses: zone_counts, calendar, city_weather
WITH series AS (
    SELECT pulocationid, date, coalesce(trip_count, 0) AS trip_count
    FROM (
        SELECT pulocationid, unnest((SELECT list(date) FROM calendar)) AS date
        FROM (SELECT DISTINCT pulocationid FROM trips WHERE pulocationid IS NOT NULL)
    )
    LEFT JOIN zone_counts USING (pulocationid, date)
), centred AS (
    SELECT *, median(trip_count) OVER (PARTITION BY pulocationid, isodow(date)) AS usual_count FROM series
), scaled AS (
    SELECT *, median(abs(trip_count - usual_count)) OVER (PARTITION BY pulocationid, isodow(date)) AS spread
    FROM centred
)
SELECT pulocationid, date AS pickup_date, trip_count, usual_count, spread,
       precipitation_sum, wind_gusts_10m_max
FROM scaled LEFT JOIN city_weather USING (date)
WHERE abs(trip_count - usual_count) > 5 * greatest(spread, 1)
