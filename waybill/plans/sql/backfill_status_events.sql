-- uses: parsed_events, curate_orders
SELECT order_id, courier_id, status, ts
FROM parsed_events
WHERE order_id IN (SELECT order_id FROM curate_orders)
