WITH positions AS (
    SELECT start_lat AS lat, start_lon AS lon FROM trips_legacy
    UNION
    SELECT end_lat, end_lon FROM trips_legacy
), placed AS (
    SELECT lat, lon, zone_id,
           sqrt((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)) AS degrees
    FROM positions JOIN zones ON latitude BETWEEN lat - 1 AND lat + 1
    WHERE degrees <= 0.05
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY degrees, zone_id) = 1
)
SELECT file_month,
       CASE WHEN regexp_full_match(trip_pickup_datetime, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            THEN try_strptime(trim(trip_pickup_datetime), '%Y-%m-%d %H:%M:%S')
       END AS tpep_pickup_datetime,
       pickup.zone_id AS pulocationid,
       dropoff.zone_id AS dolocationid,
       trip_distance,
       total_amt AS total_amount
FROM trips_legacy
LEFT JOIN placed AS pickup ON pickup.lat = start_lat AND pickup.lon = start_lon
LEFT JOIN placed AS dropoff ON dropoff.lat = end_lat AND dropoff.lon = end_lon
