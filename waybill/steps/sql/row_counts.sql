SELECT 'orders' AS dataset, count(*) AS row_count FROM orders_landed
UNION ALL SELECT 'inventory', count(*) FROM inventory_landed
UNION ALL SELECT 'status', count(*) FROM status_landed
UNION ALL SELECT 'gps', count(*) FROM gps_landed
