-- uses: curate_orders
SELECT * FROM status_landed SEMI JOIN curate_orders USING (order_id)
