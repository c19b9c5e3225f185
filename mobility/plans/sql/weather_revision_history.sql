-- uses: fetched_days
WITH opening AS (
    SELECT *
    FROM fetched_days
    WINDOW fetches AS (PARTITION BY location_id, date ORDER BY fetched_at, response_id)
    QUALIFY row_number() OVER fetches = 1
         OR temperature_2m_mean IS DISTINCT FROM lag(temperature_2m_mean) OVER fetches
         OR precipitation_sum IS DISTINCT FROM lag(precipitation_sum) OVER fetches
)
SELECT location_id, date,
       CAST(row_number() OVER versions AS INT) AS version,
       temperature_2m_mean, precipitation_sum,
       fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to
FROM opening
WINDOW versions AS (PARTITION BY location_id, date ORDER BY fetched_at, response_id)
