-- Each order file cleaned on its own.
-- uses: latest_order_rows, order_words
SELECT order_id, customer_id, item_id, quantity, price, coalesce(meaning, 'unknown') AS status,
       order_ts, note,
       (quantity::DECIMAL(20, 0) * try_cast(price AS DECIMAL(10, 2)))::DECIMAL(21, 2)
           AS total_order_value,
       file_name
FROM latest_order_rows LEFT JOIN order_words ON word = lower(trim(status, ' '))
WHERE lower(trim(status, ' ')) <> 'test'
