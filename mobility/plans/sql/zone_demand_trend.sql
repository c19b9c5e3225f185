-- uses: zone_counts
SELECT today.pulocationid,
       today.date AS pickup_date,
       today.trip_count,
       CAST(sum(past.trip_count) FILTER (today.date - past.date < 7) AS BIGINT) AS trailing_week,
       coalesce(max(past.trip_count) FILTER (today.date - past.date = 7), 0) AS week_before,
       today.trip_count / nullif(week_before, 0) AS week_ratio,
       CAST(sum(past.trip_count) FILTER (month(past.date) = month(today.date)) AS BIGINT)
           AS month_to_date
FROM zone_counts AS today
JOIN zone_counts AS past
  ON past.pulocationid = today.pulocationid AND past.date BETWEEN today.date - 31 AND today.date
GROUP BY today.pulocationid, today.date, today.trip_count
