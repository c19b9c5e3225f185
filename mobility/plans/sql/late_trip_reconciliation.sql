-- uses: priced
WITH dated AS (SELECT *, year(pickup_date) * 100 + month(pickup_date) AS own_month FROM priced)
SELECT pickup_date,
       count(*) FILTER (file_month = own_month) AS in_own_file,
       count(*) FILTER (file_month > own_month) AS in_later_files,
       count(*) FILTER (file_month < own_month) AS in_earlier_files,
       count(*) AS corrected_count
FROM dated
WHERE own_month IN (SELECT file_month FROM trips)
GROUP BY ALL
