-- uses: fetched_days
SELECT *
FROM fetched_days
QUALIFY row_number() OVER (
    PARTITION BY location_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
