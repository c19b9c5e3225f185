SELECT *, CASE WHEN kept THEN rows_before ELSE 0 END AS rows_after
FROM (
    SELECT file_month, count(*) AS rows_before, rank() OVER (ORDER BY file_month DESC) <= 3 AS kept
    FROM trips
    GROUP BY file_month
)
