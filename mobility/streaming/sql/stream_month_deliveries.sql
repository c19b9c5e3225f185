-- uses: reissued
SELECT file_month, pickup_date, delivery_no, count(*) AS row_count, sum(cents) / 100 AS fare_sum
FROM reissued
WHERE file_month IN (SELECT DISTINCT file_month FROM reissued ORDER BY file_month DESC LIMIT 3)
GROUP BY ALL
