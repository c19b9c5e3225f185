WITH files AS (
    SELECT file_month, delivery_no,
           count(*) AS row_count,
           CAST(count(DISTINCT date) AS INT) AS days_with_trips,
           max(date) AS last_date
    FROM (
        SELECT *,
               CASE WHEN strftime(tpep_pickup_datetime, '%Y%m') = CAST(file_month AS VARCHAR)
                    THEN CAST(tpep_pickup_datetime AS DATE) END AS date
        FROM trip_deliveries
    )
    GROUP BY ALL
)
SELECT *,
       CAST(day(last_day(make_date(file_month // 100, file_month % 100, 1)))
            - coalesce(day(last_date), 0) AS INT) AS days_cut_off,
       delivery_no = max(delivery_no) OVER (PARTITION BY file_month) AS is_newest,
       delivery_no IS NOT DISTINCT FROM
           max(delivery_no) FILTER (last_date = last_day(last_date)) OVER (PARTITION BY file_month)
           AS is_chosen,
       (SELECT nullif(count(*), 0) FROM trips WHERE file_month = files.file_month) AS published_rows
FROM files
