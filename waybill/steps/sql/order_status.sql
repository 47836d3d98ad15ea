-- uses: order_words
SELECT status, coalesce(meaning, 'unknown') AS canonical
FROM orders_landed LEFT JOIN order_words ON word = lower(trim(status, ' '))
