-- uses: priced
SELECT file_month,
       count(*) AS row_count,
       count(*) - count(tpep_pickup_datetime) AS null_pickups,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       sum(cents) / 100 AS fare_sum
FROM priced
GROUP BY ALL
