-- uses: counted
SELECT pickup_date AS date, count(*) AS trip_count FROM counted GROUP BY ALL
