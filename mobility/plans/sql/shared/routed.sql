-- uses: counted
SELECT * FROM counted WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
