-- uses: checked, counted
SELECT request_id, hour, count(*) AS trip_count
FROM checked JOIN counted ON pickup_date = trip_date
WHERE pickup_id IS NULL
GROUP BY ALL
