-- uses: routed
WITH hours AS (
    SELECT pulocationid, dolocationid, max_distance, hour,
           count(*) AS fares, sum(cents) AS total, sum(cents) / (100 * count(cents)) AS fare
    FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20]) AS max_distance FROM routed)
    WHERE cents IS NOT NULL AND trip_distance <= max_distance
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, max_distance,
       CAST(sum(fares) AS BIGINT) AS fare_count,
       sum(total) / (100 * sum(fares)) AS average_fare,
       first(hour ORDER BY fare, hour) AS cheapest_hour,
       min(fare) AS cheapest_fare
FROM hours
GROUP BY ALL
