-- uses: counted
WITH placed AS (
    SELECT file_month, coalesce(district, 'unknown') AS district, pulocationid, cents
    FROM counted LEFT JOIN zones ON zone_id = pulocationid
    WHERE pulocationid IS NOT NULL
)
SELECT CASE grouping(file_month, district, pulocationid)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'district' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       file_month, district, pulocationid,
       count(*) AS trip_count,
       sum(cents) / (100 * count(cents)) AS average_fare,
       median(CAST(cents AS DOUBLE)) / 100 AS median_fare
FROM placed
GROUP BY ROLLUP (file_month, district, pulocationid)
HAVING count(*) > 0
