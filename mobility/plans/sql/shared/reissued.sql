-- uses: newest_issues
-- Every trip row after the newest issues have replaced their months.
SELECT *,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS HUGEINT) END AS cents
FROM (
    SELECT * FROM newest_issues
    UNION ALL BY NAME
    SELECT *, 0 AS delivery_no
    FROM trips
    WHERE file_month NOT IN (SELECT file_month FROM trip_deliveries)
)
