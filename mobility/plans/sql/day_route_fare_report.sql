-- uses: counted
WITH hours AS (
    SELECT hour, count(*) AS trip_count, sum(cents) / (100 * count(cents)) AS average_fare
    FROM counted
    WHERE pickup_date = '2024-03-16' AND pulocationid = 88 AND dolocationid = 203
      AND trip_distance <= 3
    GROUP BY ALL
)
SELECT *,
       format('{:,.2f}', average_fare) AS fare_text,
       average_fare IS NOT NULL AND row_number() OVER (ORDER BY average_fare NULLS LAST, hour) = 1
           AS is_cheapest
FROM hours
