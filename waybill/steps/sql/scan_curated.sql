-- uses: curate_orders
SELECT * FROM curate_orders
