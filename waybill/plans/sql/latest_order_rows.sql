-- uses: parsed_order_rows
SELECT order_id, customer_id, item_id, quantity, price, status, placed_at AS order_ts, note,
       file_name
FROM parsed_order_rows
QUALIFY row_number() OVER (
    PARTITION BY file_name, order_id
    ORDER BY placed_at DESC NULLS LAST, customer_id, item_id, quantity, price, status, note) = 1
