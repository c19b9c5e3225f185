-- uses: checked
SELECT trip_date, coalesce(pickup_id, 0) AS pickup_id, coalesce(dropoff_id, 0) AS dropoff_id,
       count(*) AS request_count
FROM checked
WHERE status = 'VALID'
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM checked WHERE status = 'VALID')
