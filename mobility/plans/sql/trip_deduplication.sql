SELECT file_month, vendorid,
       CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_trips,
       max(copies) AS most_copies
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
GROUP BY ALL
