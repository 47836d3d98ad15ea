-- uses: order_words, event_words
SELECT 'orders' AS dataset, lower(trim(status, ' ')) AS token,
       CASE WHEN token <> 'test' THEN coalesce(meaning, 'unknown') ELSE 'dropped' END AS mapped_to,
       count(*) AS row_count, count(DISTINCT status) AS spellings
FROM orders_landed LEFT JOIN order_words ON word = lower(trim(status, ' '))
GROUP BY ALL
UNION ALL
SELECT 'status', lower(trim(status, ' ')), coalesce(meaning, 'unknown'),
       count(*), count(DISTINCT status)
FROM status_landed LEFT JOIN event_words ON word = lower(trim(status, ' '))
GROUP BY ALL
