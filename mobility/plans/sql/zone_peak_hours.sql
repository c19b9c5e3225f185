-- uses: counted
WITH windows AS (
    SELECT file_month, pulocationid,
           tpep_pickup_datetime AS peak_start,
           count(*) OVER (
               PARTITION BY file_month, pulocationid ORDER BY epoch_us(tpep_pickup_datetime)
               RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS peak_trips,
           count(*) OVER (PARTITION BY pulocationid, pickup_date, hour) AS in_clock_hour
    FROM counted
    WHERE pulocationid IS NOT NULL
)
SELECT * EXCLUDE (in_clock_hour), max(in_clock_hour) OVER zone_month AS clock_hour_trips
FROM windows
WINDOW zone_month AS (PARTITION BY file_month, pulocationid)
QUALIFY row_number() OVER (zone_month ORDER BY peak_trips DESC, peak_start) = 1
