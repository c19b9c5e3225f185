-- uses: counted
WITH means AS (
    SELECT isodow(pickup_date) >= 6 AS is_weekend,
           hour,
           count(*) AS fare_count,
           avg(cents) / 100 AS average_fare,
           avg(CASE WHEN isfinite(COLUMNS('^(fare|tip|tolls)_amount|extra|tax|surcharge|fee'))
                    THEN round(COLUMNS('^(fare|tip|tolls)_amount|extra|tax|surcharge|fee'), 2)
                    ELSE 0 END)
    FROM counted
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       average_fare - fare_amount - extra - mta_tax - tip_amount - tolls_amount
           - improvement_surcharge - congestion_surcharge - airport_fee AS other
FROM means
