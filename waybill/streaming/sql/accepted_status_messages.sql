-- uses: checked_messages
SELECT message_id, publish_time, try_cast(doc ->> 'order_id' AS BIGINT) AS order_id,
       nullif(doc ->> 'courier_id', '') AS courier_id, nullif(doc ->> 'status', '') AS status,
       nullif(doc ->> 'ts', '') AS ts
FROM checked_messages
WHERE topic = 'status' AND reason IS NULL
