-- uses: newest_order_rows
SELECT * FROM newest_order_rows
