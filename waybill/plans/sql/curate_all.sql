-- uses: curate_orders, curate_inventory, curate_status_events, curate_gps_events, newest_files
SELECT dataset, file_name AS input_file, row_count AS rows_loaded, rows_written,
       rows_written - timed AS rows_without_time
FROM (SELECT 'orders' AS dataset, count(*) AS rows_written, count(order_ts) AS timed
      FROM curate_orders
      UNION ALL SELECT 'inventory', count(*), count(last_update) FROM curate_inventory
      UNION ALL SELECT 'status', count(*), count(ts) FROM curate_status_events
      UNION ALL SELECT 'gps', count(*), count(event_time) FROM curate_gps_events)
JOIN newest_files USING (dataset)
