-- Every day of every month that has a file.
SELECT CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE) AS date
FROM (SELECT DISTINCT make_date(file_month // 100, file_month % 100, 1) AS first_day FROM trips)
