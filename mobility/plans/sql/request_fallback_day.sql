-- uses: checked, counted
WITH latest AS (
    SELECT request_id, pickup_date, count(*) AS trips, sum(cents) / (100 * count(cents)) AS average_fare
    FROM checked JOIN counted ON pulocationid = pickup_id AND dolocationid = dropoff_id
    WHERE pickup_date <= trip_date AND (distance_cap IS NULL OR trip_distance <= distance_cap)
    GROUP BY request_id, pickup_date
    QUALIFY pickup_date = max(pickup_date) OVER (PARTITION BY request_id)
)
SELECT request_id, pickup_date AS fallback_date, coalesce(trips, 0) AS trip_count, average_fare
FROM checked LEFT JOIN latest USING (request_id)
WHERE pickup_id IS NOT NULL AND pickup_date IS DISTINCT FROM trip_date
