-- Every trip row, with its pickup date and hour and its fare in cents.
SELECT *,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       strftime(tpep_pickup_datetime, '%H:00') AS hour,
       CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS HUGEINT) END AS cents
FROM trips
