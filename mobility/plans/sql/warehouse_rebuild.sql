-- uses: newest_days
WITH landed AS (
    SELECT 1 AS preference, 'delivery' AS source, delivery_no, file_month,
           CAST(tpep_pickup_datetime AS DATE) AS date
    FROM trip_deliveries
    UNION ALL
    SELECT 2, 'current', NULL, file_month, CAST(tpep_pickup_datetime AS DATE) FROM trips
    UNION ALL
    SELECT 3, 'legacy', NULL, file_month,
           CASE WHEN regexp_full_match(trip_pickup_datetime, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
                THEN CAST(try_strptime(trim(trip_pickup_datetime), '%Y-%m-%d %H:%M:%S') AS DATE) END
    FROM trips_legacy
), chosen AS (
    SELECT file_month, source, delivery_no
    FROM landed
    GROUP BY file_month, preference, source, delivery_no
    HAVING source <> 'delivery'
        OR bool_or(date = last_day(date) AND year(date) * 100 + month(date) = file_month)
    QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY preference, delivery_no DESC) = 1
), counts AS (
    SELECT file_month, source, delivery_no, date, count(*) AS trip_count FROM landed GROUP BY ALL
)
SELECT days.date, chosen.source, chosen.delivery_no, trip_count,
       days.* EXCLUDE (response_id, location_id, fetched_at, date)
FROM newest_days AS days
JOIN chosen ON chosen.file_month = year(days.date) * 100 + month(days.date)
LEFT JOIN counts
    ON counts.date = days.date AND counts.file_month = chosen.file_month
   AND counts.source = chosen.source AND counts.delivery_no IS NOT DISTINCT FROM chosen.delivery_no
WHERE location_id = 1
