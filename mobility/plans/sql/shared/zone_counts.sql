-- uses: counted
SELECT pulocationid, pickup_date AS date, count(*) AS trip_count
FROM counted
WHERE pulocationid IS NOT NULL
GROUP BY ALL
