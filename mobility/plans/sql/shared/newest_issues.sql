SELECT * FROM trip_deliveries QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_month)
