-- uses: routed
WITH quartiles AS (
    SELECT pulocationid, dolocationid,
           list(cents ORDER BY cents)[CAST(ceil(count(*) / 4) AS INT)] AS low,
           list(cents ORDER BY cents)[CAST(ceil(3 * count(*) / 4) AS INT)] AS high
    FROM routed
    WHERE cents IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid,
       cents / 100 AS fare, low / 100 AS q1, high / 100 AS q3,
       CASE WHEN cents < low - 3 * (high - low) THEN 'low'
            WHEN cents > high + 3 * (high - low) THEN 'high' END AS side
FROM routed JOIN quartiles USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
