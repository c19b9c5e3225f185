-- uses: checked, counted
SELECT request_id, hour, count(*) AS trip_count, sum(cents) / (100 * count(cents)) AS average_fare
FROM checked
JOIN counted ON pickup_date = trip_date AND pulocationid = pickup_id AND dolocationid = dropoff_id
WHERE distance_cap IS NULL OR trip_distance <= distance_cap
GROUP BY ALL
