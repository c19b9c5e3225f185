-- uses: routed
WITH timed AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM routed
), hours AS (
    SELECT pulocationid, dolocationid, hour,
           count(*) AS trip_count,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS typical_seconds,
           list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS slow_seconds
    FROM timed
    WHERE seconds > 0
    GROUP BY pulocationid, dolocationid, hour
)
SELECT *,
       typical_seconds - min(typical_seconds) OVER route AS delay_seconds,
       row_number() OVER route = 1 AS is_fastest
FROM hours
WINDOW route AS (PARTITION BY pulocationid, dolocationid ORDER BY typical_seconds, hour)
