-- uses: parsed_events, curate_orders, newest_files
SELECT order_id, courier_id, status, ts
FROM parsed_events
WHERE file_name IN (SELECT file_name FROM newest_files WHERE dataset = 'status')
  AND order_id IN (SELECT order_id FROM curate_orders)
