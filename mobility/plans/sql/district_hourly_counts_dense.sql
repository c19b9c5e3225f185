-- uses: counted, calendar
WITH districts AS (
    SELECT district FROM zones WHERE district IS NOT NULL UNION SELECT 'unknown'
), series AS (
    SELECT *, printf('%02d:00', unnest(range(24))) AS hour
    FROM (SELECT unnest((SELECT list(district) FROM districts)) AS district, date AS pickup_date FROM calendar)
), pickups AS (
    SELECT coalesce(district, 'unknown') AS district, pickup_date, hour, count(*) AS trips
    FROM counted LEFT JOIN zones ON zone_id = pulocationid
    GROUP BY ALL
)
SELECT district, pickup_date, hour, coalesce(trips, 0) AS trip_count
FROM series LEFT JOIN pickups USING (district, pickup_date, hour)
