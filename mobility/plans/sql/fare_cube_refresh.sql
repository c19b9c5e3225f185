-- uses: reissued
SELECT file_month, pulocationid, dolocationid,
       count(DISTINCT date_trunc('hour', tpep_pickup_datetime)) AS cube_cells,
       count(*) AS trip_count,
       sum(cents) / (100 * count(cents)) AS average_fare
FROM reissued
WHERE year(pickup_date) * 100 + month(pickup_date) = file_month
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
