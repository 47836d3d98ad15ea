SELECT quantity, price,
       (quantity::DECIMAL(20, 0) * try_cast(price AS DECIMAL(10, 2)))::DECIMAL(21, 2)
           AS total_order_value
FROM orders_landed
