-- uses: priced
-- The trips that were picked up in the month of their file.
SELECT * FROM priced WHERE year(pickup_date) * 100 + month(pickup_date) = file_month
