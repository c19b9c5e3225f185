-- Each response once, with its copies and the reason why it cannot be decoded, if any.
SELECT *,
       count(*) OVER (PARTITION BY response_id) AS copies,
       CAST(end_epoch AS HUGEINT) - start_epoch AS span,
       CASE WHEN interval_s <> 86400 THEN 'interval'
            WHEN span <= 0 OR span % 86400 <> 0 THEN 'range'
            WHEN variables IS NULL OR len(variables) <> 9 OR list_count(variables) <> 9
                THEN 'variables'
            WHEN len([v FOR v IN variables IF len(v) * 86400 <> end_epoch - start_epoch]) > 0
                THEN 'length' END AS reason
FROM weather_series
QUALIFY row_number() OVER (PARTITION BY response_id) = 1
