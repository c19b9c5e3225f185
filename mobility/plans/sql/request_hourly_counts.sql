-- uses: count_answers
SELECT request_id, hour, trip_count FROM count_answers
