-- uses: item_stock, curate_orders
SELECT s.item_id, on_hand, coalesce(sum(quantity), 0)::BIGINT AS units_7d,
       7 * on_hand / sum(quantity)::DOUBLE AS cover_days
FROM item_stock AS s
LEFT JOIN (FROM curate_orders WHERE quantity > 0 AND status <> 'cancelled') AS o
    ON o.item_id = s.item_id
   AND order_ts > snapshot_time - INTERVAL 168 HOUR AND order_ts <= snapshot_time
WHERE next_time IS NULL
GROUP BY s.item_id, on_hand
