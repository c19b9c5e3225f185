-- uses: counted
SELECT pickup_date, count(*) AS trip_count FROM counted GROUP BY ALL
