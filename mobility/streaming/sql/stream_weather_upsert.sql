-- uses: newest_days
SELECT location_id, date, response_id, * EXCLUDE (response_id, location_id, fetched_at, date)
FROM newest_days
