-- uses: counted
-- The n-th row of a ride at some fare is paired if there is an n-th row at the opposite fare.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ride, cents) AS nth
    FROM (
        SELECT pickup_date, hour, cents,
               CAST((vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
                    AS VARCHAR) AS ride
        FROM counted
    )
), matched AS (
    SELECT one.*, other.ride IS NOT NULL AS paired
    FROM numbered AS one
    LEFT JOIN (SELECT * FROM numbered WHERE cents <> 0) AS other
      ON other.ride = one.ride AND other.nth = one.nth AND other.cents = -one.cents
)
SELECT pickup_date, hour,
       count(*) AS trip_count,
       sum(cents) / (100 * count(cents)) AS average_fare,
       count(*) FILTER (paired AND cents < 0) AS cancelled_pairs,
       count(*) FILTER (NOT paired) AS net_trip_count,
       sum(cents) FILTER (NOT paired) / (100 * count(cents) FILTER (NOT paired)) AS net_average_fare
FROM matched
GROUP BY ALL
