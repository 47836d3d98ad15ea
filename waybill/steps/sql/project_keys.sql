-- uses: curate_orders
SELECT order_id FROM curate_orders
