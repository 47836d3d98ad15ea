-- uses: curate_orders, curate_inventory
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(total_order_value) DESC, item_id)::INT
           AS item_rank,
       item_id, count(*) AS order_count, sum(total_order_value)::DECIMAL(31, 2) AS order_value
FROM curate_orders
LEFT JOIN (SELECT item_id, min(category) AS category FROM curate_inventory GROUP BY item_id)
    USING (item_id)
WHERE status = 'delivered' AND item_id IS NOT NULL AND total_order_value IS NOT NULL
GROUP BY category, item_id
QUALIFY item_rank <= 10
