-- uses: checked
SELECT request_id, status, trip_date, pickup_id, dropoff_id, distance_cap FROM checked
