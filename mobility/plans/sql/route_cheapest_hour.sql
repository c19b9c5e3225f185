-- uses: routed
WITH hours AS (
    SELECT pickup_date, pulocationid, dolocationid, hour, sum(cents) / (100 * count(cents)) AS fare
    FROM routed
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_date, pulocationid, dolocationid,
       first(hour ORDER BY fare, hour) AS cheapest_hour,
       min(fare) AS cheapest_fare,
       format('{:,.2f}', min(fare)) AS fare_text,
       CAST(count(*) AS INT) AS hours_compared
FROM hours
GROUP BY ALL
