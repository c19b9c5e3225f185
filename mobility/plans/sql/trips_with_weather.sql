-- uses: priced, local_weather
WITH located AS (
    SELECT priced.*, location_id FROM priced LEFT JOIN zones ON zone_id = pulocationid
), readings AS (
    SELECT *
    FROM (SELECT DISTINCT location_id, pickup_date FROM located) JOIN local_weather USING (location_id)
    WHERE pickup_date - date BETWEEN 0 AND 3
    QUALIFY date = max(date) OVER (PARTITION BY location_id, pickup_date)
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount, location_id,
       date AS weather_date,
       nullif(temperature_2m_mean, 'NaN') AS temperature_2m_mean,
       nullif(precipitation_sum, 'NaN') AS precipitation_sum
FROM located LEFT JOIN readings USING (location_id, pickup_date)
