-- uses: local_weather
WITH observed AS (
    SELECT location_id, date, round(CAST(temperature_2m_mean AS DOUBLE), 2) AS degrees
    FROM local_weather
    WHERE isfinite(temperature_2m_mean) AND NOT no_temperatures
), wanted AS (
    SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM observed
    GROUP BY location_id
)
SELECT wanted.location_id, wanted.date,
       CASE WHEN a.date = b.date THEN a.degrees
            ELSE round(a.degrees + (b.degrees - a.degrees) * (wanted.date - a.date) / (b.date - a.date), 9)
       END AS temperature,
       CAST(greatest(b.date - a.date - 1, 0) AS INT) AS gap_days
FROM wanted
ASOF JOIN observed AS a ON a.location_id = wanted.location_id AND wanted.date >= a.date
ASOF JOIN observed AS b ON b.location_id = wanted.location_id AND wanted.date <= b.date
