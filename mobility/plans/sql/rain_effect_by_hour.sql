-- uses: counted, daily_counts, city_weather
WITH series AS (
    SELECT date AS pickup_date, is_wet, printf('%02d:00', unnest(range(24))) AS hour
    FROM daily_counts JOIN city_weather USING (date)
    WHERE is_wet IS NOT NULL
), pickups AS (
    SELECT pickup_date, hour, count(*) AS trips FROM counted GROUP BY ALL
)
SELECT isodow(pickup_date) >= 6 AS is_weekend,
       hour,
       CAST(count(*) FILTER (is_wet) AS INT) AS wet_days,
       CAST(count(*) FILTER (NOT is_wet) AS INT) AS dry_days,
       avg(coalesce(trips, 0)) FILTER (is_wet) AS wet_mean,
       avg(coalesce(trips, 0)) FILTER (NOT is_wet) AS dry_mean,
       wet_mean / nullif(dry_mean, 0) AS wet_ratio
FROM series LEFT JOIN pickups USING (pickup_date, hour)
GROUP BY is_weekend, hour
