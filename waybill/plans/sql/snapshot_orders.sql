SELECT order_id, customer_id, item_id, quantity, nullif(price, '') AS price,
       nullif(status, '') AS status, nullif(order_ts, '') AS order_ts, nullif(note, '') AS note
FROM orders_source
