SELECT * FROM orders_source ORDER BY ALL LIMIT 5
