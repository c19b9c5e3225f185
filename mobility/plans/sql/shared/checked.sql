-- Every request with its status and, if it is valid, its parsed values.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date NOT LIKE '0000%'
                THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day,
           coalesce(puid, '') <> '' AS has_pickup,
           coalesce(doid, '') <> '' AS has_dropoff,
           try_cast(trim(puid, ' ') AS DOUBLE) AS pickup,
           try_cast(trim(doid, ' ') AS DOUBLE) AS dropoff,
           CASE WHEN regexp_full_match(
                    max_distance, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(max_distance, ' ') AS DOUBLE) END AS cap
    FROM requests
), judged AS (
    SELECT *,
           CASE WHEN coalesce(date, '') = '' THEN 'MISSING_DATE'
                WHEN day IS NULL THEN 'BAD_DATE'
                WHEN day NOT BETWEEN '2009-01-01' AND '2024-05-31' THEN 'DATE_OUT_OF_RANGE'
                WHEN has_pickup <> has_dropoff THEN 'MISSING_ZONE'
                WHEN NOT has_pickup THEN 'VALID'
                WHEN NOT regexp_full_match(puid, ' *[+-]?[0-9]+ *')
                  OR NOT regexp_full_match(doid, ' *[+-]?[0-9]+ *') THEN 'BAD_ZONE'
                WHEN (pickup BETWEEN 1 AND 265 AND dropoff BETWEEN 1 AND 265) IS NOT TRUE
                    THEN 'ZONE_OUT_OF_RANGE'
                WHEN max_distance <> '' AND isfinite(cap) IS NOT TRUE THEN 'BAD_DISTANCE'
                ELSE 'VALID' END AS status
    FROM typed
)
SELECT request_id, received_at, max_distance, status,
       CASE WHEN status = 'VALID' THEN day END AS trip_date,
       CASE WHEN status = 'VALID' THEN CAST(pickup AS BIGINT) END AS pickup_id,
       CASE WHEN status = 'VALID' THEN CAST(dropoff AS BIGINT) END AS dropoff_id,
       CASE WHEN status = 'VALID' AND has_pickup THEN cap END AS distance_cap
FROM judged
