-- uses: fare_answers
SELECT request_id, hour, trip_count, average_fare, format('{:,.2f}', average_fare) AS fare_text
FROM fare_answers
