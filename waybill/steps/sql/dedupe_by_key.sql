-- uses: latest_order_rows
SELECT * FROM latest_order_rows
