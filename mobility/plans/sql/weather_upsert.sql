-- uses: newest_days, local_weather
SELECT location_id, date,
       CASE WHEN load_seq IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       newest_days.* EXCLUDE (response_id, location_id, fetched_at, date)
FROM newest_days LEFT JOIN local_weather USING (location_id, date)
UNION ALL
SELECT location_id, date, 'kept',
       nullif(COLUMNS(* EXCLUDE (load_seq, location_id, date, no_temperatures)), 'NaN')
FROM local_weather ANTI JOIN newest_days USING (location_id, date)
