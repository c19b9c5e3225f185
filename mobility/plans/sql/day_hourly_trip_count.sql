-- uses: counted
SELECT hour, count(*) AS trip_count FROM counted WHERE pickup_date = '2024-03-16' GROUP BY ALL
