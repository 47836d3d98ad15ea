-- uses: curate_orders, curate_inventory, curate_status_events, curate_gps_events
WITH headers(dataset, names) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'item_id', 'quantity', 'price', 'status',
                       'order_ts', 'note', 'total_order_value']),
           ('inventory', ['item_id', 'name', 'category', 'warehouse', 'stock_level', 'last_update',
                          'stock_alert_flag']),
           ('status', ['order_id', 'courier_id', 'status', 'ts']),
           ('gps', ['courier_id', 'lat', 'lon', 'event_time', 'order_id', 'status', 'ts'])
), records AS (
    SELECT 'orders' AS dataset, to_json(curate_orders) AS record FROM curate_orders
    UNION ALL SELECT 'inventory', to_json(curate_inventory) FROM curate_inventory
    UNION ALL SELECT 'status', to_json(curate_status_events) FROM curate_status_events
    UNION ALL SELECT 'gps', to_json(pings)
    FROM (SELECT * REPLACE (lat + 0.0 AS lat, lon + 0.0 AS lon) FROM curate_gps_events) AS pings
), counts AS (
    SELECT dataset, column_name, column_no, nullif(record ->> column_name, '') AS value,
           count(record) AS holders
    FROM (SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
          FROM headers)
    LEFT JOIN records USING (dataset)
    GROUP BY ALL
)
SELECT dataset, column_name, column_no, sum(holders)::BIGINT AS row_count,
       coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS missing,
       count(value) AS distinct_values,
       coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
