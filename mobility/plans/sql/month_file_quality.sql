WITH dated AS (
    SELECT *, year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) - file_month AS drift
    FROM trips
)
SELECT file_month,
       count(*) AS row_count,
       count(*) FILTER (drift = 0) AS kept,
       count(*) FILTER (drift < 0) AS before_month,
       count(*) FILTER (drift > 0) AS after_month,
       count(*) FILTER (drift IS NULL) AS no_time,
       count(*) FILTER (drift = 0
           AND (pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265) IS NOT TRUE
       ) AS bad_zone,
       count(*) FILTER (drift = 0 AND (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE)
           AS bad_distance,
       count(*) FILTER (drift = 0 AND (isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE)
           AS bad_amount
FROM dated
GROUP BY ALL
