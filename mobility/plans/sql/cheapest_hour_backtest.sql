-- uses: routed
WITH hours AS (
    SELECT file_month, pulocationid, dolocationid, hour,
           file_month // 100 * 12 + file_month % 100 AS month_no,
           sum(cents) / (100 * count(*)) AS fare,
           sum(sum(cents)) OVER route_month / (100 * sum(count(*)) OVER route_month) AS route_fare,
           min(fare) OVER route_month AS lowest
    FROM routed
    WHERE cents IS NOT NULL
    GROUP BY file_month, pulocationid, dolocationid, hour
    WINDOW route_month AS (PARTITION BY file_month, pulocationid, dolocationid)
    QUALIFY count(*) OVER route_month > 1
), advice AS (
    SELECT pulocationid, dolocationid, month_no + 1 AS month_no,
           min(hour) AS hour, max(route_fare - fare) AS promised
    FROM hours
    WHERE fare = lowest
    GROUP BY ALL
)
SELECT file_month,
       count(*) AS routes_checked,
       count(*) FILTER (fare = lowest) AS still_cheapest,
       count(*) FILTER (fare < route_fare) AS below_average,
       avg(promised) AS promised_saving,
       avg(route_fare - fare) AS realised_saving
FROM hours JOIN advice USING (pulocationid, dolocationid, month_no, hour)
GROUP BY ALL
