-- uses: newest_order_rows, curate_orders
SELECT *,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN order_id IN (SELECT order_id FROM newest_order_rows) THEN 'dropped_order'
            ELSE 'unknown_order' END AS reason
FROM status_landed ANTI JOIN curate_orders USING (order_id)
