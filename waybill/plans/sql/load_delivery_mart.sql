-- uses: curate_orders, stock_history, order_milestones, delivery_routes
SELECT order_id, order_ts::DATE AS order_date, customer_id,
       CASE WHEN customer_id IS NOT NULL
            THEN min(order_ts::DATE) OVER (PARTITION BY customer_id) END AS customer_since,
       item_id,
       (SELECT min(category) FROM stock_history
        WHERE stock_history.item_id = curate_orders.item_id
          AND valid_from <= order_ts AND (valid_to IS NULL OR order_ts < valid_to)) AS category,
       status, total_order_value, courier_id,
       CASE WHEN picked_up_at >= order_ts
            THEN (epoch_us(picked_up_at) - epoch_us(order_ts)) // 1000000 END AS wait_s,
       delivery_s, path_m
FROM curate_orders
LEFT JOIN order_milestones USING (order_id)
LEFT JOIN (SELECT order_id, path_m FROM delivery_routes) USING (order_id)
WHERE order_id IS NOT NULL
