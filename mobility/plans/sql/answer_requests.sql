-- uses: checked, count_answers, fare_answers
WITH totals AS (
    SELECT request_id, CAST(sum(trip_count) AS BIGINT) AS matches
    FROM (FROM count_answers UNION ALL BY NAME FROM fare_answers)
    GROUP BY ALL
), cheapest AS (
    SELECT request_id, hour, average_fare
    FROM fare_answers
    WHERE average_fare IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY average_fare, hour) = 1
), answered AS (
    SELECT *, CASE WHEN pickup_id IS NOT NULL AND matches IS NULL THEN 'NO_DATA' ELSE status END AS outcome
    FROM checked LEFT JOIN totals USING (request_id) LEFT JOIN cheapest USING (request_id)
)
SELECT request_id,
       outcome AS status,
       CASE WHEN outcome <> 'VALID' THEN NULL
            WHEN pickup_id IS NULL THEN 'Trip Count For Each Hour'
            WHEN distance_cap IS NULL THEN 'Average Fare For Each Hour'
            ELSE 'Average Fare For Each Hour (Distance <= ' || max_distance || ' miles)' END AS title,
       CASE WHEN outcome IN ('VALID', 'NO_DATA') THEN coalesce(matches, 0) END AS trip_count,
       hour AS cheapest_hour,
       average_fare AS cheapest_fare
FROM answered
