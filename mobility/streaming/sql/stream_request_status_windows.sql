-- uses: checked
SELECT window_start,
       count(*) AS request_count,
       count(*) FILTER (status <> 'VALID') AS rejected_count,
       count(DISTINCT trip_date) AS distinct_dates
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM checked
)
GROUP BY ALL
