-- uses: reissued
SELECT file_month, pickup_date, delivery_no, count(*) AS row_count, sum(cents) / 100 AS fare_sum
FROM reissued
GROUP BY ALL
