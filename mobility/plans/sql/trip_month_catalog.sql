-- uses: checked
WITH held AS (
    SELECT file_month, count(*) AS trips FROM trips GROUP BY ALL
), asked AS (
    SELECT CAST(strftime(trip_date, '%Y%m') AS INT) AS file_month, count(*) AS requests
    FROM checked
    WHERE status = 'VALID'
    GROUP BY ALL
)
SELECT file_month,
       trips IS NOT NULL AS is_stored,
       coalesce(trips, 0) AS row_count,
       coalesce(requests, 0) AS request_count,
       file_month IS NOT DISTINCT FROM (SELECT min(file_month) FROM held) AS is_oldest,
       (SELECT CAST(count(*) AS INT) FROM held) AS stored_month_count
FROM held FULL JOIN asked USING (file_month)
