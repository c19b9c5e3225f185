-- uses: responses
SELECT response_id, copies,
       CASE WHEN reason IS NULL THEN 'VALID' ELSE 'BAD_SERIES' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN CAST(span // 86400 AS INT) END AS day_count,
       CASE WHEN reason IS NULL
            THEN len([v FOR v IN flatten(variables) IF v IS NULL OR isnan(v)]) END AS missing_values
FROM responses
