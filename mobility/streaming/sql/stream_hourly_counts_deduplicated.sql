-- uses: counted
SELECT pickup_date, hour, count(*) AS trip_count FROM (SELECT DISTINCT * FROM counted) GROUP BY ALL
