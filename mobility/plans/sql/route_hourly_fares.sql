-- uses: routed
SELECT pickup_date, pulocationid, dolocationid, hour,
       count(*) AS trip_count,
       count(cents) AS fare_count,
       sum(cents) / 100 AS fare_sum,
       sum(cents) / (100 * count(cents)) AS average_fare
FROM routed
GROUP BY ALL
