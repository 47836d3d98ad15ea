-- uses: item_stock, curate_orders
SELECT order_id, item_id, quantity,
       greatest(0, least(quantity, coalesce(on_hand, 0) + quantity - sum(quantity) OVER (
           PARTITION BY item_id ORDER BY order_ts NULLS LAST, order_id)))::INT AS allocated,
       quantity - allocated AS backordered
FROM curate_orders LEFT JOIN (FROM item_stock WHERE next_time IS NULL) USING (item_id)
WHERE status = 'pending' AND order_id IS NOT NULL AND item_id IS NOT NULL AND quantity > 0
