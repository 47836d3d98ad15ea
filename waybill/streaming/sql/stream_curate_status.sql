-- uses: live_events, curate_orders
SELECT DISTINCT order_id, courier_id, status, ts
FROM live_events
WHERE order_id IN (SELECT order_id FROM curate_orders)
