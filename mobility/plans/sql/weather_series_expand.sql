-- uses: fetched_days
SELECT * EXCLUDE (fetched_at) FROM fetched_days
