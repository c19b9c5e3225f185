-- uses: routed
WITH hours AS (
    SELECT pulocationid, dolocationid, CAST(isodow(pickup_date) AS INT) AS weekday, hour,
           count(*) AS fares, sum(cents) AS total, sum(cents) / (100 * count(cents)) AS fare
    FROM routed
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, weekday,
       CAST(sum(fares) AS BIGINT) AS fare_count,
       sum(total) / (100 * sum(fares)) AS overall_fare,
       first(hour ORDER BY fare, hour) AS cheapest_hour,
       min(fare) AS cheapest_fare,
       first(hour ORDER BY fare DESC, hour) AS dearest_hour,
       max(fare) AS dearest_fare
FROM hours
GROUP BY ALL
