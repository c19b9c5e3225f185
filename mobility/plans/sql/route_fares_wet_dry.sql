-- uses: routed, city_weather
WITH hours AS (
    SELECT pulocationid, dolocationid, is_wet, hour,
           count(*) AS fares, sum(cents) AS total, sum(cents) / (100 * count(cents)) AS fare
    FROM routed JOIN city_weather ON date = pickup_date
    WHERE cents IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT pulocationid, dolocationid, is_wet,
           CAST(sum(fares) AS BIGINT) AS fare_count,
           sum(total) / (100 * sum(fares)) AS mean_fare,
           first(hour ORDER BY fare, hour) AS cheapest_hour
    FROM hours
    GROUP BY ALL
)
SELECT pulocationid, dolocationid,
       wet.fare_count AS wet_count, dry.fare_count AS dry_count,
       wet.mean_fare AS wet_fare, dry.mean_fare AS dry_fare,
       wet.cheapest_hour AS wet_cheapest_hour, dry.cheapest_hour AS dry_cheapest_hour
FROM sides AS wet JOIN sides AS dry USING (pulocationid, dolocationid)
WHERE wet.is_wet AND NOT dry.is_wet
