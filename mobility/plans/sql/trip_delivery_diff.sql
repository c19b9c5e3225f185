-- uses: newest_issues
WITH issued AS (
    SELECT * FROM trips WHERE false
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_no) FROM newest_issues
), held AS (
    SELECT * FROM trips WHERE file_month IN (SELECT file_month FROM issued)
), compared AS (
    SELECT 'unchanged' AS fate, * FROM (FROM held INTERSECT ALL FROM issued)
    UNION ALL SELECT 'added', * FROM (FROM issued EXCEPT ALL FROM held)
    UNION ALL SELECT 'removed', * FROM (FROM held EXCEPT ALL FROM issued)
)
SELECT file_month,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed
FROM compared
GROUP BY ALL
