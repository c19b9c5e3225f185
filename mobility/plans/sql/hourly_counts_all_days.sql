-- uses: counted
SELECT pickup_date, hour,
       count(*) AS trip_count,
       CAST(sum(count(*)) OVER (PARTITION BY pickup_date) AS BIGINT) AS day_count
FROM counted
GROUP BY pickup_date, hour
