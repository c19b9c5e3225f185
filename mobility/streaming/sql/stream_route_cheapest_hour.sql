-- uses: routed
WITH hours AS (
    SELECT file_month, pulocationid, dolocationid, hour,
           count(*) AS fares, sum(cents) / (100 * count(cents)) AS fare
    FROM routed
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
SELECT file_month, pulocationid, dolocationid,
       CAST(sum(fares) AS BIGINT) AS fare_count,
       first(hour ORDER BY fare, hour) AS cheapest_hour,
       min(fare) AS cheapest_fare
FROM hours
GROUP BY ALL
