-- uses: routed
WITH ranked AS (
    SELECT file_month,
           CAST(row_number() OVER (
               PARTITION BY file_month ORDER BY count(*) DESC, pulocationid, dolocationid) AS INT) AS place,
           pulocationid, dolocationid,
           count(*) AS trip_count,
           count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS trip_share,
           sum(cents) / (100 * count(cents)) AS average_fare
    FROM routed
    GROUP BY file_month, pulocationid, dolocationid
), earlier AS (
    SELECT file_month + CASE WHEN file_month % 100 = 12 THEN 89 ELSE 1 END AS file_month,
           pulocationid, dolocationid, place AS previous_place
    FROM ranked
)
SELECT ranked.*, previous_place
FROM ranked LEFT JOIN earlier USING (file_month, pulocationid, dolocationid)
WHERE place <= 20
