-- uses: newest_days
WITH loaded AS (
    SELECT * EXCLUDE (response_id, location_id, fetched_at)
    FROM newest_days
    WHERE location_id = 1 AND date BETWEEN '2024-01-01' AND '2024-08-07'
)
SELECT * EXCLUDE (load_seq) FROM daily_weather ANTI JOIN loaded USING (date)
UNION ALL
SELECT * FROM loaded
