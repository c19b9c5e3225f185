-- uses: newest_days
WITH inserted AS (
    SELECT date, coalesce(COLUMNS(* EXCLUDE (response_id, location_id, fetched_at, date)), -1)
    FROM newest_days
    WHERE location_id = 1 AND date = '2024-08-07'
)
SELECT * EXCLUDE (load_seq) FROM daily_weather ANTI JOIN inserted USING (date)
UNION ALL
SELECT * FROM inserted
