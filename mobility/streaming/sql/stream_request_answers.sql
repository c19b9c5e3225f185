-- uses: checked, count_answers, fare_answers
SELECT request_id,
       coalesce(answers.hour, 'none') AS hour,
       CASE WHEN pickup_id IS NOT NULL AND trip_count IS NULL THEN 'NO_DATA' ELSE status END AS status,
       trip_count,
       average_fare
FROM checked
LEFT JOIN (FROM count_answers UNION ALL BY NAME FROM fare_answers) AS answers USING (request_id)
