-- uses: snapshot_orders, snapshot_inventory, land_status_messages, land_gps_messages
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(order_ts AS TIMESTAMP)
                WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(order_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS placed_at
    FROM snapshot_orders
), real_orders AS (
    SELECT order_id
    FROM timed
    QUALIFY lower(trim(status, ' ')) <> 'test' AND row_number() OVER (
        PARTITION BY order_id
        ORDER BY placed_at DESC NULLS LAST, customer_id, item_id, quantity, price, status) = 1
), known_events AS (
    SELECT * FROM land_status_messages WHERE order_id IN (FROM real_orders)
), pairs AS (
    SELECT *
    FROM land_gps_messages LEFT JOIN known_events USING (courier_id)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT 'orders' AS dataset, (SELECT count(*) FROM orders_source) AS rows_source,
       (SELECT count(*) FROM snapshot_orders) AS rows_landed,
       (SELECT count(*) FROM real_orders) AS rows_written
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory_docs), count(*), count(*)
FROM snapshot_inventory
UNION ALL
SELECT 'status', (SELECT count(*) FROM status_messages),
       (SELECT count(*) FROM land_status_messages), (SELECT count(*) FROM known_events)
UNION ALL
SELECT 'gps', (SELECT count(*) FROM gps_messages),
       (SELECT count(*) FROM land_gps_messages), (SELECT count(*) FROM pairs)
