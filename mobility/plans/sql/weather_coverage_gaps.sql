WITH wanted AS (
    SELECT location_id,
           CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-08-07', INTERVAL 1 DAY)) AS DATE)
               AS date
    FROM (SELECT location_id FROM location_weather UNION SELECT location_id FROM weather_series)
), lacking AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INT) AS run
    FROM wanted ANTI JOIN location_weather USING (location_id, date)
)
SELECT location_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INT) AS missing_days
FROM lacking
GROUP BY location_id, run
